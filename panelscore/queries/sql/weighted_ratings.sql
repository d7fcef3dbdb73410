-- Accepted ratings with their rater's summed weight in hundredths.
-- needs: cohort_weights
SELECT *
FROM accepted_ratings
JOIN (SELECT rater_id, sum(weight_pct) AS pct, count(*) AS rater_cohorts
      FROM cohort_weights GROUP BY ALL) USING (rater_id)
