-- Rank by plain mean.
-- needs: rank_subjects
SELECT subject_id, cohort, unweighted_score, unweighted_rank FROM rank_subjects
