-- The size of each input, and its rows without a null in a declared column.
SELECT 'ratings' AS table_name, count(*) AS num_rows,
       count(rater_id || subject_id || score) AS filled_rows FROM ratings
UNION ALL SELECT 'raters', count(*), count(rater_id || rater_name) FROM raters
UNION ALL SELECT 'subjects', count(*), count(subject_id || subject_name || cohort) FROM subjects
