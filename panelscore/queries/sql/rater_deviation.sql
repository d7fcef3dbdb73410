-- Each rater's distance from the cohort's norm.
-- needs: cohort_baseline
SELECT rater_id, cohort, sum(times)::BIGINT AS num_ratings,
       round(sum(abs(share - baseline)), 9) AS deviation
FROM dense_shares JOIN cohort_baseline USING (cohort, score) GROUP BY ALL
