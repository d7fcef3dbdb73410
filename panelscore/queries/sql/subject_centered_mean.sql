-- Each subject's raw and centered mean.
-- needs: centered_ratings
SELECT subject_id, cohort, avg(score) AS unweighted_score, round(avg(centered), 9) AS centered_score
FROM centered_ratings GROUP BY ALL
