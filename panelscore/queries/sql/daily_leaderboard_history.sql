-- The whole method, repeated for the ratings up to each day.
-- needs: submissions, rater_roster, subject_roster, default_tiers
WITH standing AS (
    SELECT as_of_day, rater_id, subject_id, cohort, arg_max(score, submissions.seq) AS score
    FROM (SELECT DISTINCT utc_day AS as_of_day FROM submissions)
    JOIN submissions ON utc_day <= as_of_day
    JOIN rater_roster USING (rater_id) JOIN subject_roster USING (subject_id) GROUP BY ALL
), shares AS (
    SELECT as_of_day, rater_id, cohort, level, avg((score = level)::INT) AS share
    FROM standing
    JOIN (SELECT DISTINCT as_of_day, cohort, score AS level FROM standing) USING (as_of_day, cohort)
    GROUP BY ALL
), deviations AS (
    SELECT as_of_day, rater_id, cohort, round(sum(abs(share - baseline)), 9) AS deviation
    FROM (SELECT *, avg(share) OVER (PARTITION BY as_of_day, cohort, level) AS baseline FROM shares)
    GROUP BY ALL
), scores AS (
    SELECT as_of_day, subject_id, count(DISTINCT rater_id) AS num_raters,
           sum(score::HUGEINT * weight_pct) / sum(weight_pct) AS weighted_score
    FROM standing JOIN deviations USING (as_of_day, rater_id)
    JOIN default_tiers ON deviation > above AND deviation <= up_to GROUP BY ALL
)
SELECT *, lag(rank) OVER (PARTITION BY subject_id ORDER BY as_of_day) AS previous_rank
FROM (SELECT *, rank() OVER (PARTITION BY as_of_day ORDER BY weighted_score DESC) AS rank FROM scores)
