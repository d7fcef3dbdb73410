-- The spread of each subject's scores.
-- needs: accepted_ratings
SELECT subject_id, stddev_samp(score) AS score_stddev FROM accepted_ratings GROUP BY ALL
