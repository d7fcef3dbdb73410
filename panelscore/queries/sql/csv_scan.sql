-- The ratings and the rosters, which a trip through CSV leaves unchanged.
SELECT 'ratings' AS table_name, seq, rater_id, subject_id, score FROM ratings
UNION ALL BY NAME SELECT 'raters' AS table_name, * FROM raters
UNION ALL BY NAME SELECT 'subjects' AS table_name, * FROM subjects
