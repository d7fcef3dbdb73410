-- Accepted ratings with their weight.
-- needs: weighted_ratings
SELECT rater_id, subject_id, score, pct / 100 AS weight FROM weighted_ratings
