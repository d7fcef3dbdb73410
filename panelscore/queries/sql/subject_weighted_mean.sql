-- Each subject's weighted mean.
-- needs: subject_scores
SELECT subject_id, weighted_score FROM subject_scores
