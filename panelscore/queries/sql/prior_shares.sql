-- Last season's shares, zeros included, beside that season's norm.
-- needs: prior_clean_ratings
SELECT *, avg(share) OVER (PARTITION BY cohort, score) AS baseline
FROM (
    SELECT rater_id, cohort, levels.score, count(*) AS num_ratings,
           count(*) FILTER (given.score = levels.score) / count(*) AS share
    FROM prior_clean_ratings given
    JOIN (SELECT DISTINCT cohort, score FROM prior_clean_ratings) levels USING (cohort)
    GROUP BY ALL
)
