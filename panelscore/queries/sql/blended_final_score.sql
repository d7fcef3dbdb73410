-- Two thirds of the scaled score plus a third of the scaled verdict, which is (score + verdict) / 6.
-- needs: weighted_ratings
WITH verdicts AS (
    SELECT subject_id, arg_max(discussion_score, seq) AS discussion_score
    FROM discussions WHERE discussion_score IN (-1, 0, 1) GROUP BY ALL
), blended AS (
    SELECT subject_id, cohort, sum(score * pct) / sum(pct) AS weighted_score, discussion_score,
           sum((score + discussion_score) * pct) / sum(6 * pct) AS final_score
    FROM weighted_ratings LEFT JOIN verdicts USING (subject_id) GROUP BY ALL
)
SELECT *, if(final_score IS NULL, NULL, rank() OVER overall) AS final_rank,
       if(final_score IS NULL, NULL, rank() OVER in_cohort) AS cohort_final_rank
FROM blended
WINDOW overall AS (ORDER BY final_score DESC NULLS LAST),
       in_cohort AS (PARTITION BY cohort ORDER BY final_score DESC NULLS LAST)
