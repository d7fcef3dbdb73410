-- The correlation between the scores from two halves of the raters.
-- needs: weighted_ratings
WITH halves AS (
    SELECT subject_id, cohort, md5('0:' || rater_id) < '8' AS in_first,
           sum(score * pct) / sum(pct) AS weighted, sum(score) / count(*) AS unweighted
    FROM weighted_ratings GROUP BY ALL
)
SELECT if(cohort IS NULL, 'all', 'cohort') AS scope, cohort, count(*) AS num_subjects,
       round(nullif(corr(a.weighted, b.weighted), 'nan'), 9) AS weighted_correlation,
       round(nullif(corr(a.unweighted, b.unweighted), 'nan'), 9) AS unweighted_correlation
FROM halves a JOIN halves b USING (subject_id, cohort) WHERE a.in_first AND NOT b.in_first
GROUP BY ROLLUP (cohort) HAVING count(*) > 0
