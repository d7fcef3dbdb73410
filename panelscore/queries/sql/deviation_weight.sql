-- The weight that each deviation earns.
-- needs: cohort_weights
SELECT rater_id, cohort, deviation, weight_pct / 100 AS weight FROM cohort_weights
