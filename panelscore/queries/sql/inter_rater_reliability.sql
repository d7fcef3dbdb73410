-- Krippendorff's alpha per cohort.
-- needs: accepted_ratings
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY subject_id) AS m FROM accepted_ratings QUALIFY m >= 2
), levels AS (
    SELECT cohort, score, count(*) AS times FROM counted GROUP BY ALL
), observed AS (
    SELECT cohort, count(DISTINCT subject_id) AS num_subjects, count(DISTINCT a.seq) AS n,
           sum(pow(a.score - b.score, 2) / (a.m - 1)) AS squared,
           sum((a.score <> b.score)::INT / (a.m - 1)) AS unequal
    FROM counted a JOIN counted b USING (subject_id, cohort) GROUP BY ALL
), expected AS (
    SELECT cohort, sum(a.times * b.times * pow(a.score - b.score, 2)) AS squared,
           sum(a.times * b.times * (a.score <> b.score)::INT) AS unequal
    FROM levels a JOIN levels b USING (cohort) GROUP BY ALL
)
SELECT cohort, num_subjects, n AS num_ratings,
       round(1 - (o.squared / n) / nullif(e.squared / (n * (n - 1)), 0), 9) AS alpha_interval,
       round(1 - (o.unequal / n) / nullif(e.unequal / (n * (n - 1)), 0), 9) AS alpha_nominal
FROM observed o JOIN expected e USING (cohort)
