-- Every lowest and every highest rating of each subject.
-- needs: clean_ratings, rater_roster
WITH sides AS (
    SELECT *, 'low' AS side FROM clean_ratings
    QUALIFY score = min(score) OVER (PARTITION BY subject_id)
    UNION ALL
    SELECT *, 'high' FROM clean_ratings QUALIFY score = max(score) OVER (PARTITION BY subject_id)
)
SELECT subject_id, side, rater_id, rater_name, score,
       count(*) OVER (PARTITION BY subject_id, side) AS tied_raters
FROM sides LEFT JOIN rater_roster USING (rater_id)
