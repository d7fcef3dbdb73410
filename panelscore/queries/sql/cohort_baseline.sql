-- The mean of the raters' distributions.
-- needs: dense_shares
SELECT cohort, score, count(*) AS active_raters, count(*) FILTER (times > 0) AS giving_raters,
       avg(share) AS baseline
FROM dense_shares GROUP BY ALL
