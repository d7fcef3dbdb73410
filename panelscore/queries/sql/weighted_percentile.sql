-- Percentile by weighted score.
-- needs: rank_subjects
SELECT subject_id, cohort, weighted_score, percentile FROM rank_subjects
