-- Percentile by weighted score within the cohort.
-- needs: rank_subjects
SELECT subject_id, cohort, weighted_score, cohort_percentile FROM rank_subjects
