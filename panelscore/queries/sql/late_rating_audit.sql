-- How far each day's ratings lag behind the newest that had arrived.
SELECT make_timestamp(micros)::DATE AS submitted_day, count(*) AS num_rows,
       count(*) FILTER (behind > 600e6) AS over_10_minutes,
       count(*) FILTER (behind > 3600e6) AS over_1_hour,
       count(*) FILTER (behind > 86400e6) AS over_1_day, max(behind) // 1000000 AS max_late_seconds
FROM (
    SELECT micros, max(micros) OVER (ORDER BY seq) - micros AS behind
    FROM (SELECT DISTINCT seq, epoch_us(submitted_at) AS micros FROM ratings WHERE micros IS NOT NULL)
) GROUP BY ALL
