-- Places gained through weighting.
-- needs: rank_subjects
SELECT subject_id, rank, unweighted_rank, rank_diff FROM rank_subjects
