-- Each rater's mean score.
-- needs: accepted_ratings
SELECT rater_id, sum(score) / count(*) AS avg_score, count(*) AS num_ratings
FROM accepted_ratings GROUP BY ALL
