-- Rank by weighted score.
-- needs: rank_subjects
SELECT subject_id, cohort, weighted_score, rank FROM rank_subjects
