-- Rank by plain mean within the cohort.
-- needs: rank_subjects
SELECT subject_id, cohort, unweighted_score, cohort_unweighted_rank FROM rank_subjects
