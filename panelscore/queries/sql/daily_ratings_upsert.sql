-- The load log, with the table recomputed as of each day.
-- needs: submissions
WITH offers AS (
    SELECT utc_day AS load_day, max(seq) AS offered,
           max(max(seq)) OVER (PARTITION BY rater_id, subject_id ORDER BY utc_day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM submissions GROUP BY rater_id, subject_id, utc_day
), outcomes AS (
    SELECT load_day, count(*) FILTER (held IS NULL) AS inserted,
           count(*) FILTER (offered > held) AS updated, count(*) FILTER (offered <= held) AS stale
    FROM offers GROUP BY ALL
)
SELECT load_day, inserted, updated, stale, count(*) AS table_rows, sum(score)::BIGINT AS score_sum
FROM (SELECT outcomes.*, rater_id, subject_id, arg_max(score, seq) AS score
      FROM outcomes JOIN submissions ON utc_day <= load_day GROUP BY ALL)
GROUP BY ALL
