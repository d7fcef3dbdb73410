-- Each rater's gaps to their peers in one cohort, against those in all others.
-- needs: accepted_ratings
WITH gaps AS (
    SELECT a.rater_id, subject_id, a.cohort, avg(a.score - b.score) AS gap
    FROM accepted_ratings a JOIN accepted_ratings b USING (subject_id)
    WHERE a.rater_id <> b.rater_id GROUP BY ALL
), sides AS (
    SELECT rater_id, own.cohort, gaps.cohort = own.cohort AS is_own, count(*) AS n,
           avg(gap) AS mean_gap, var_samp(gap) / count(*) AS variance
    FROM (SELECT DISTINCT rater_id, cohort FROM gaps) own JOIN gaps USING (rater_id) GROUP BY ALL
)
SELECT rater_id, cohort, here.n AS compared, round(here.mean_gap, 9) AS mean_gap,
       round(here.mean_gap - there.mean_gap, 9) AS lean,
       if(here.n >= 10 AND there.n >= 10 AND round(here.variance + there.variance, 9) > 0,
          round((here.mean_gap - there.mean_gap) / sqrt(here.variance + there.variance), 9),
          NULL) AS t_value,
       coalesce(abs(t_value) >= 3, false) AS flagged
FROM (SELECT * FROM sides WHERE is_own) here
LEFT JOIN (SELECT * FROM sides WHERE NOT is_own) there USING (rater_id, cohort)
