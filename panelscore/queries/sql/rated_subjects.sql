-- The listed subjects that have raters.
-- needs: subject_scores
SELECT subject_id, subject_name, cohort, num_raters FROM subject_scores
