-- The spread of each subject's scores, and what it bodes.
-- needs: clean_ratings
SELECT subject_id, count(*) AS num_raters, avg(score) AS mean_score,
       stddev_samp(score) AS score_stddev,
       CASE WHEN count(*) = 1 THEN 'single'
            WHEN 2 * sum(score) < 7 * count(*) THEN 'ordinary'
            WHEN count(*) * sum(score::HUGEINT * score) - sum(score) * sum(score)
                 >= count(*) * (count(*) - 1) THEN 'controversial'
            ELSE 'uncontroversial' END AS outlook
FROM clean_ratings GROUP BY subject_id
