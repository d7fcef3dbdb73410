-- Raters, ratings and voting power per cohort and tier.
-- needs: cohort_weights
WITH counted AS (
    SELECT cohort, weight_pct, count(DISTINCT rater_id) AS num_raters, count(score) AS num_ratings,
           avg(score) AS mean_score
    FROM (SELECT DISTINCT cohort, default_tiers.weight_pct FROM cohort_weights, default_tiers)
    LEFT JOIN cohort_weights USING (cohort, weight_pct)
    LEFT JOIN accepted_ratings USING (rater_id, cohort) GROUP BY ALL
)
SELECT cohort, weight_pct, num_raters, num_ratings,
       num_raters / sum(num_raters) OVER in_cohort AS rater_share,
       num_ratings * weight_pct / sum(num_ratings * weight_pct) OVER in_cohort AS power_share,
       mean_score
FROM counted WINDOW in_cohort AS (PARTITION BY cohort)
