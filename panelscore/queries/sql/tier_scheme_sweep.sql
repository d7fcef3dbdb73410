-- Scores and ranks under every scheme.
-- needs: rater_deviation
WITH weights AS (
    SELECT scheme, rater_id, cohort,
           coalesce(arg_min(weight_pct, cutoff) FILTER (cutoff >= deviation),
                    arg_max(weight_pct, cutoff))::HUGEINT AS pct
    FROM rater_deviation, weight_tiers GROUP BY ALL
), scores AS (
    SELECT scheme, subject_id, sum(pct)::BIGINT AS total_weight_pct,
           sum(score * pct) / nullif(sum(pct), 0) AS weighted_score
    FROM accepted_ratings JOIN weights USING (rater_id) GROUP BY ALL
)
SELECT *, if(weighted_score IS NULL, NULL,
             rank() OVER (PARTITION BY scheme ORDER BY weighted_score DESC NULLS LAST)) AS rank
FROM scores
