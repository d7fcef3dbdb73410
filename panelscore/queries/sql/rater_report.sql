-- Distribution, deviation and weight per rater and cohort.
-- needs: rater_share_matrix, deviation_weight, rater_mean
SELECT rater_share_matrix.*, deviation, weight, avg_score
FROM rater_share_matrix JOIN deviation_weight USING (rater_id, cohort)
JOIN rater_mean USING (rater_id)
