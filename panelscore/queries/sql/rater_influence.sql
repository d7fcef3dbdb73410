-- How far scores would move without each rater.
-- needs: subject_scores
SELECT rater_id, count(*) AS num_ratings, count(*) - count(shift) AS sole_ratings,
       round(coalesce(sum(shift), 0), 9) AS total_shift, round(max(shift), 9) AS max_shift
FROM (
    SELECT rater_id, abs(weighted_score - sum(score * pct) OVER peers / sum(pct) OVER peers) AS shift
    FROM weighted_ratings JOIN subject_scores USING (subject_id)
    WINDOW peers AS (PARTITION BY subject_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
) GROUP BY ALL
