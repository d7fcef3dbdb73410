-- The verdicts in each tenth of a cohort's ranking.
-- needs: blended_final_score
SELECT cohort, band, count(*) AS num_subjects, avg(weighted_score) AS mean_score,
       count(*) FILTER (discussion_score = -1) AS num_against,
       count(*) FILTER (discussion_score = 0) AS num_neutral,
       count(*) FILTER (discussion_score = 1) AS num_for, avg(discussion_score) AS mean_verdict
FROM (SELECT *, 1 + 10 * (rank() OVER (PARTITION BY cohort ORDER BY weighted_score DESC) - 1)
                    // count(*) OVER (PARTITION BY cohort) AS band FROM blended_final_score)
GROUP BY ALL
