-- Clean ratings whose rater and subject are listed.
-- needs: clean_ratings, rater_roster, subject_roster
SELECT c.seq, rater_id, subject_id, score, cohort
FROM clean_ratings c JOIN rater_roster USING (rater_id) JOIN subject_roster USING (subject_id)
