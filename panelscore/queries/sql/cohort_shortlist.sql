-- The best tenth of each cohort.
-- needs: subject_scores
WITH placed AS (
    SELECT subject_id, subject_name, cohort, weighted_score,
           rank() OVER (PARTITION BY cohort ORDER BY weighted_score DESC) AS place,
           (count(*) OVER (PARTITION BY cohort) + 9) // 10 AS seats
    FROM subject_scores WHERE num_raters >= 3
)
SELECT *, max(weighted_score) FILTER (place > seats) OVER (PARTITION BY cohort) AS best_left_out
FROM placed QUALIFY place <= seats
