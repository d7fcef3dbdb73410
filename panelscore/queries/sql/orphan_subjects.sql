-- Numbers in the ratings that no subjects row has.
SELECT subject_id, count(*) AS rating_rows, count(DISTINCT rater_id) AS num_raters
FROM ratings ANTI JOIN subjects USING (subject_id) GROUP BY ALL
