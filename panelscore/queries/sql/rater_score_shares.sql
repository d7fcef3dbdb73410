-- How often each rater gave each score in each cohort.
-- needs: accepted_ratings
SELECT rater_id, cohort, score, count(*) AS times,
       count(*) / sum(count(*)) OVER (PARTITION BY rater_id, cohort) AS share
FROM accepted_ratings GROUP BY rater_id, cohort, score
