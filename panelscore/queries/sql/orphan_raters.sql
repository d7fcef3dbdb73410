-- Addresses in the ratings that no raters row has.
SELECT rater_id, count(*) AS rating_rows, min(seq) AS first_seq
FROM ratings ANTI JOIN raters USING (rater_id) GROUP BY ALL
