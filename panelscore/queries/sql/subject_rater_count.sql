-- Each subject's number of raters.
-- needs: subject_scores
SELECT subject_id, num_raters FROM subject_scores
