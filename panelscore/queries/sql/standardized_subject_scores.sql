-- Mean z value and mean standing of each subject's ratings.
-- needs: accepted_ratings
SELECT subject_id, cohort, count(*) AS num_raters, round(avg(z), 9) AS mean_z,
       round(avg(standing), 9) AS mean_standing
FROM (
    SELECT *, coalesce((score - avg(score) OVER own) / nullif(stddev_pop(score) OVER own, 0), 0) AS z,
           (rank() OVER upward - 1 + count(*) OVER upward) / 2 / count(*) OVER own AS standing
    FROM accepted_ratings
    WINDOW own AS (PARTITION BY rater_id, cohort),
           upward AS (PARTITION BY rater_id, cohort ORDER BY score)
) GROUP BY ALL
