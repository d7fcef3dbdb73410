-- The rejected ratings.
-- needs: drop_incomplete, rater_roster, subject_roster
SELECT DISTINCT seq, rater_id, subject_id, score,
       CASE WHEN seq NOT IN (SELECT seq FROM drop_incomplete) THEN 'incomplete'
            WHEN rater_id NOT IN (SELECT rater_id FROM rater_roster) THEN 'unknown_rater'
            WHEN subject_id NOT IN (SELECT subject_id FROM subject_roster) THEN 'unknown_subject'
       END AS reason
FROM ratings WHERE reason IS NOT NULL
