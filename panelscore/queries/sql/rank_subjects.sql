-- All ranks and percentiles of each subject.
-- needs: subject_scores
SELECT * EXCLUDE (subject_name),
       rank() OVER (ORDER BY weighted_score DESC) AS rank,
       rank() OVER (ORDER BY unweighted_score DESC) AS unweighted_rank,
       unweighted_rank - rank AS rank_diff,
       (rank() OVER upward + count(*) OVER upward) / 2 / count(*) OVER () AS percentile,
       rank() OVER (PARTITION BY cohort ORDER BY weighted_score DESC) AS cohort_rank,
       (rank() OVER cohort_upward + count(*) OVER cohort_upward) / 2
           / count(*) OVER (PARTITION BY cohort) AS cohort_percentile,
       rank() OVER (PARTITION BY cohort ORDER BY unweighted_score DESC) AS cohort_unweighted_rank,
       cohort_unweighted_rank - cohort_rank AS cohort_rank_diff
FROM subject_scores
WINDOW upward AS (ORDER BY weighted_score),
       cohort_upward AS (PARTITION BY cohort ORDER BY weighted_score)
