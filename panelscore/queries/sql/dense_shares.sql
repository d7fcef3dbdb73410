-- Shares with a zero for each score of the cohort that the rater never gave.
-- needs: rater_score_shares
SELECT rater_id, cohort, score, coalesce(times, 0) AS times, coalesce(share, 0) AS share
FROM (SELECT DISTINCT rater_id, cohort FROM rater_score_shares)
JOIN (SELECT DISTINCT cohort, score FROM rater_score_shares) USING (cohort)
LEFT JOIN rater_score_shares USING (rater_id, cohort, score)
