-- Types and nulls of the declared columns.
SELECT table_name, column_name, declared_type,
       found = replace(upper(declared_type), 'STRING', 'VARCHAR') AS type_ok,
       total_rows, total_rows - filled AS null_rows, type_ok AND null_rows = 0 AS passed
FROM (
    SELECT 'ratings', 'rater_id', 'string', typeof(min(rater_id)), count(*), count(rater_id)
    FROM ratings UNION ALL
    SELECT 'ratings', 'subject_id', 'bigint', typeof(min(subject_id)), count(*), count(subject_id)
    FROM ratings UNION ALL
    SELECT 'ratings', 'score', 'bigint', typeof(min(score)), count(*), count(score)
    FROM ratings UNION ALL
    SELECT 'raters', 'rater_id', 'string', typeof(min(rater_id)), count(*), count(rater_id)
    FROM raters UNION ALL
    SELECT 'raters', 'rater_name', 'string', typeof(min(rater_name)), count(*), count(rater_name)
    FROM raters UNION ALL
    SELECT 'subjects', 'subject_id', 'bigint', typeof(min(subject_id)), count(*), count(subject_id)
    FROM subjects UNION ALL
    SELECT 'subjects', 'subject_name', 'string', typeof(min(subject_name)), count(*),
           count(subject_name)
    FROM subjects UNION ALL
    SELECT 'subjects', 'cohort', 'string', typeof(min(cohort)), count(*), count(cohort)
    FROM subjects
) AS checked(table_name, column_name, declared_type, found, total_rows, filled)
