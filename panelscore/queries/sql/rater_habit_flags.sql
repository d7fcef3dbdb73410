-- The variety of each rater's scores.
-- needs: clean_ratings
WITH numbered AS (
    SELECT rater_id, score,
           row_number() OVER (PARTITION BY rater_id ORDER BY seq)
               - row_number() OVER (PARTITION BY rater_id, score ORDER BY seq) AS run,
           count(*) OVER (PARTITION BY rater_id) / count(*) OVER (PARTITION BY rater_id, score)
               AS rarity
    FROM clean_ratings
)
SELECT rater_id, count(*) AS num_ratings, count(DISTINCT score) AS levels_used,
       avg(log2(rarity)) AS entropy_bits, max(run_length) AS longest_run,
       CASE WHEN levels_used = 1 THEN 'flat' WHEN min(score) >= 4 THEN 'inflating'
            WHEN max(score) <= 2 THEN 'harsh' WHEN bool_and(score IN (1, 5)) THEN 'polar'
            ELSE 'mixed' END AS habit
FROM (SELECT *, count(*) OVER (PARTITION BY rater_id, score, run) AS run_length FROM numbered)
GROUP BY rater_id HAVING count(*) >= 10
