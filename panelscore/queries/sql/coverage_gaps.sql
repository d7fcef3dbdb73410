-- Listed raters and subjects with too few ratings.
-- needs: accepted_ratings
SELECT 'rater' AS kind, rater_id AS entity_id, rater_name AS display_name,
       (SELECT count(*) FROM accepted_ratings a WHERE a.rater_id = r.rater_id) AS num_ratings,
       (SELECT count(*) FROM ratings a WHERE a.rater_id = r.rater_id) AS raw_rows
FROM rater_roster r WHERE num_ratings < 10
UNION ALL
SELECT 'subject', subject_id::VARCHAR, subject_name,
       (SELECT count(*) FROM accepted_ratings a WHERE a.subject_id = s.subject_id) AS num_ratings,
       (SELECT count(*) FROM ratings a WHERE a.subject_id = s.subject_id)
FROM subject_roster s WHERE num_ratings < 3
