-- The standings once all ratings have arrived.
-- needs: rank_subjects
SELECT subject_id, cohort, num_raters, weighted_score, rank, cohort_rank, percentile
FROM rank_subjects
