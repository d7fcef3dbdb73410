-- Last season's deviations.
-- needs: prior_shares
SELECT rater_id, cohort, num_ratings, round(sum(abs(share - baseline)), 9) AS deviation
FROM prior_shares GROUP BY ALL
