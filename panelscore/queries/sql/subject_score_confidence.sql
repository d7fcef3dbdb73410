-- Standard error and shrunk score of each subject.
-- needs: subject_scores
SELECT subject_id, cohort, weighted_score, sum(pct) * sum(pct) / sum(pct * pct) AS effective_raters,
       if(count(*) > 1, sqrt(sum(pow(pct * (score - weighted_score), 2))) / sum(pct), NULL)
           AS standard_error,
       (effective_raters * weighted_score + 5 * cohort_mean) / (effective_raters + 5) AS shrunk_score
FROM weighted_ratings
JOIN (SELECT *, avg(weighted_score) OVER (PARTITION BY cohort) AS cohort_mean FROM subject_scores)
    USING (subject_id, cohort)
GROUP BY subject_id, cohort, weighted_score, cohort_mean
