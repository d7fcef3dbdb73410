-- What each rating adds to its subject's score.
-- needs: weighted_ratings
SELECT subject_id, rater_id, score, rater_cohorts, pct / 100 AS effective_weight,
       pct / sum(pct) OVER (PARTITION BY subject_id) AS weight_share,
       score * weight_share AS contribution
FROM weighted_ratings
