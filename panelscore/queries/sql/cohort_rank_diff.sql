-- Places gained through weighting within the cohort.
-- needs: rank_subjects
SELECT subject_id, cohort, cohort_rank, cohort_unweighted_rank, cohort_rank_diff FROM rank_subjects
