-- The largest moves up and down in each cohort.
-- needs: rank_subjects
SELECT cohort, if(cohort_rank_diff > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY cohort, cohort_rank_diff > 0
                          ORDER BY abs(cohort_rank_diff) DESC, subject_id)::INT AS place,
       subject_id, subject_name, cohort_rank, cohort_unweighted_rank, cohort_rank_diff
FROM rank_subjects JOIN subject_roster USING (subject_id, cohort)
WHERE cohort_rank_diff <> 0 QUALIFY place <= 20
