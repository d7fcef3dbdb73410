-- Weighted quartiles of each subject's scores.
-- needs: weighted_ratings
SELECT subject_id, count(*) AS num_raters,
       min(score) FILTER (4 * so_far >= in_all) AS lower_quartile,
       min(score) FILTER (2 * so_far >= in_all) AS median_score,
       min(score) FILTER (4 * so_far >= 3 * in_all) AS upper_quartile
FROM (SELECT *, sum(pct) OVER (PARTITION BY subject_id ORDER BY score) AS so_far,
             sum(pct) OVER (PARTITION BY subject_id) AS in_all FROM weighted_ratings)
GROUP BY ALL
