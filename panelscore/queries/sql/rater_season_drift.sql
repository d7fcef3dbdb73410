-- Each rater this season against the last.
-- needs: rater_deviation, prior_deviation
WITH moves AS (
    SELECT rater_id, cohort,
           round(sum(abs(coalesce(this.share, 0) - coalesce(past.share, 0))), 9) AS moved
    FROM rater_score_shares this FULL JOIN prior_shares past USING (rater_id, cohort, score)
    GROUP BY ALL
)
SELECT rater_id, cohort,
       CASE WHEN past.deviation IS NULL THEN 'new' WHEN this.deviation IS NULL THEN 'gone'
            ELSE 'returning' END AS status,
       coalesce(this.num_ratings, 0) AS num_ratings,
       coalesce(past.num_ratings, 0) AS prior_num_ratings,
       this.deviation, past.deviation AS prior_deviation,
       if(status = 'returning', moved, NULL) AS drift
FROM moves LEFT JOIN rater_deviation this USING (rater_id, cohort)
LEFT JOIN prior_deviation past USING (rater_id, cohort)
