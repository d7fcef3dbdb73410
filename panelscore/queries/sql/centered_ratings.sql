-- Ratings shifted to a mean of 3 per rater and cohort.
-- needs: accepted_ratings
SELECT rater_id, subject_id, cohort, score,
       cohort <> '2' AND count(*) OVER (PARTITION BY rater_id) >= 10 AS adjusted,
       if(adjusted, score - avg(score) OVER (PARTITION BY rater_id, cohort) + 3, score) AS centered
FROM accepted_ratings
