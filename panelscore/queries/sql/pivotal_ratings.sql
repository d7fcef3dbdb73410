-- Ratings without which a subject would join or leave the shortlist.
-- needs: cohort_shortlist
WITH cuts AS (
    SELECT cohort, min(weighted_score) AS last_in,
           if(count(*) > max(seats), last_in, max(best_left_out)) AS next_in
    FROM cohort_shortlist GROUP BY cohort
), others AS (
    SELECT subject_id, rater_id, score,
           sum(score * pct) OVER peers / sum(pct) OVER peers AS score_without,
           subject_id IN (SELECT subject_id FROM cohort_shortlist) AS seated
    FROM weighted_ratings
    WINDOW peers AS (PARTITION BY subject_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT subject_id, cohort, rater_id, score, if(seated, 'keeps_in', 'keeps_out') AS effect,
       weighted_score, score_without, if(seated, next_in, last_in) AS rival_score
FROM others JOIN subject_scores USING (subject_id) JOIN cuts USING (cohort)
WHERE num_raters >= 3 AND seated <> (num_raters > 3 AND coalesce(score_without >= rival_score, true))
