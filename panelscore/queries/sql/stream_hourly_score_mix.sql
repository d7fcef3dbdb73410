-- Volume and level of the scores per hour and cohort.
-- needs: submissions, subject_roster
SELECT date_trunc('hour', make_timestamp(epoch_us(submitted_at))) AT TIME ZONE 'UTC' AS hour_start,
       cohort, count(*) AS submissions, avg(score) AS mean_score,
       avg((score >= 4)::INT) AS high_share
FROM submissions JOIN subject_roster USING (subject_id) GROUP BY ALL
