-- The distribution of all scores.
-- needs: accepted_ratings
SELECT if(cohort IS NULL, 'all', 'cohort') AS scope, cohort, score, count(*) AS num_ratings,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS share,
       sum(count(*)) OVER (PARTITION BY cohort ORDER BY score)
           / sum(count(*)) OVER (PARTITION BY cohort) AS cumulative_share
FROM accepted_ratings GROUP BY GROUPING SETS ((cohort, score), (score))
