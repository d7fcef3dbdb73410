-- Each subject's plain mean.
-- needs: subject_scores
SELECT subject_id, unweighted_score FROM subject_scores
