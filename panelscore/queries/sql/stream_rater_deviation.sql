-- Each rater's distance from last season's norm.
-- needs: rater_score_shares, prior_shares
WITH expected AS (
    SELECT * FROM (SELECT DISTINCT rater_id, cohort FROM rater_score_shares)
    JOIN (SELECT cohort, score, max(baseline) AS baseline FROM prior_shares GROUP BY ALL) USING (cohort)
)
SELECT rater_id, cohort, sum(times)::BIGINT AS num_ratings,
       if(count(baseline) > 0, round(sum(abs(coalesce(share, 0) - coalesce(baseline, 0))), 9), NULL)
           AS deviation,
       coalesce(num_ratings >= 10 AND deviation > 1.0166, false) AS alert
FROM rater_score_shares FULL JOIN expected USING (rater_id, cohort, score)
GROUP BY rater_id, cohort
