-- Everyone who rated each subject.
-- needs: accepted_ratings
SELECT subject_id, rater_id, rater_name FROM accepted_ratings JOIN rater_roster USING (rater_id)
