-- Accepted ratings with their cohort.
-- needs: accepted_ratings
SELECT rater_id, subject_id, cohort, score FROM accepted_ratings
