-- The ranking under calibrated tiers.
-- needs: calibrate_weight_tiers, rank_subjects
WITH weights AS (
    SELECT rater_id, sum(coalesce(
        (SELECT 100 * arg_min(weight, tier) FROM calibrate_weight_tiers WHERE cutoff >= deviation),
        (SELECT 100 * arg_max(weight, tier) FROM calibrate_weight_tiers),
        weight_pct)::BIGINT) AS pct
    FROM cohort_weights GROUP BY rater_id
), scores AS (
    SELECT subject_id, cohort, sum(score * pct) / sum(pct) AS weighted_score
    FROM accepted_ratings JOIN weights USING (rater_id) GROUP BY ALL
)
SELECT scores.*, rank() OVER (ORDER BY weighted_score DESC) AS rank, default_rank,
       default_rank - rank AS rank_gain
FROM scores JOIN (SELECT subject_id, rank AS default_rank FROM rank_subjects) USING (subject_id)
