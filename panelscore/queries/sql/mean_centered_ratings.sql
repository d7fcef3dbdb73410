-- Centered ratings as they are reported.
-- needs: centered_ratings
SELECT * EXCLUDE (centered), round(centered, 9) AS centered_score FROM centered_ratings
