-- Each rater's weight per cohort, in hundredths.
-- needs: rater_deviation, default_tiers
SELECT rater_deviation.*, weight_pct
FROM rater_deviation JOIN default_tiers ON deviation > above AND deviation <= up_to
