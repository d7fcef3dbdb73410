-- Each rater's submissions, parted at pauses of over 30 minutes.
-- needs: submissions
WITH paused AS (
    SELECT *, epoch_us(submitted_at)
              - lag(epoch_us(submitted_at)) OVER (PARTITION BY rater_id ORDER BY submitted_at) AS pause
    FROM submissions
)
SELECT rater_id, min(submitted_at) AS started_at, max(submitted_at) AS ended_at,
       count(*) AS submissions, avg(score) AS mean_score, max(score) - min(score) AS score_range
FROM (SELECT *, count(*) FILTER (pause > 1800e6)
                    OVER (PARTITION BY rater_id ORDER BY submitted_at) AS sitting FROM paused)
GROUP BY rater_id, sitting
