-- Keys that are listed more than once.
SELECT 'rater' AS kind, rater_id AS entity_id, count(*) AS num_rows,
       count(DISTINCT (rater_name, affiliation)) AS variants,
       min(seq) AS first_seq, max(seq) AS last_seq,
       concat_ws(',', if(count(DISTINCT [affiliation]) > 1, 'affiliation', NULL),
                      if(count(DISTINCT [rater_name]) > 1, 'rater_name', NULL)) AS differing
FROM raters WHERE rater_id IS NOT NULL GROUP BY rater_id HAVING count(*) > 1
UNION ALL
SELECT 'subject', subject_id::VARCHAR, count(*),
       count(DISTINCT (subject_name, cohort, affiliation, bio)), min(seq), max(seq),
       concat_ws(',', if(count(DISTINCT [affiliation]) > 1, 'affiliation', NULL),
                      if(count(DISTINCT [bio]) > 1, 'bio', NULL),
                      if(count(DISTINCT [cohort]) > 1, 'cohort', NULL),
                      if(count(DISTINCT [subject_name]) > 1, 'subject_name', NULL))
FROM subjects WHERE subject_id IS NOT NULL GROUP BY subject_id HAVING count(*) > 1
