-- Mean scores of the subjects, overall and per cohort.
-- needs: subject_scores
SELECT if(cohort IS NULL, 'all', 'cohort') AS scope, cohort, count(*) AS num_subjects,
       avg(weighted_score) AS mean_weighted, avg(unweighted_score) AS mean_unweighted
FROM subject_scores GROUP BY ROLLUP (cohort)
