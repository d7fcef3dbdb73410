-- The ranking under the pooled norm and weights per cohort.
-- needs: dense_shares, pooled_baseline, default_tiers
WITH deviations AS (
    SELECT rater_id, cohort, round(sum(abs(own.share - norm.share)), 9) AS deviation
    FROM dense_shares own JOIN pooled_baseline norm USING (cohort, score) GROUP BY ALL
), scores AS (
    SELECT subject_id, cohort, count(*) AS num_raters,
           sum(score::HUGEINT * weight_pct) / sum(weight_pct) AS pooled_score
    FROM accepted_ratings JOIN deviations USING (rater_id, cohort)
    JOIN default_tiers ON deviation > above AND deviation <= up_to GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY pooled_score DESC) AS rank,
       rank() OVER (PARTITION BY cohort ORDER BY pooled_score DESC) AS cohort_rank
FROM scores
