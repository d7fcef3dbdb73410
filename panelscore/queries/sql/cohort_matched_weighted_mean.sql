-- Scores under weights per cohort and under summed weights.
-- needs: weighted_ratings
SELECT subject_id, cohort, sum(score::HUGEINT * weight_pct) / sum(weight_pct) AS matched_score,
       sum(weight_pct) / 100 AS matched_weight, sum(score * pct) / sum(pct) AS weighted_score
FROM weighted_ratings JOIN cohort_weights USING (rater_id, cohort) GROUP BY ALL
