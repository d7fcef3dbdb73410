-- Both scores of each subject.
-- needs: weighted_ratings
SELECT subject_id, cohort, sum(score * pct) / sum(pct) AS weighted_score, count(*) AS num_raters,
       sum(score) / count(*) AS unweighted_score, subject_name
FROM weighted_ratings JOIN subject_roster USING (subject_id, cohort) GROUP BY ALL
