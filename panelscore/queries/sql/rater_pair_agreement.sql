-- Agreement of raters with five or more subjects in common.
-- needs: clean_ratings
SELECT a.rater_id AS rater_a, b.rater_id AS rater_b, count(*) AS shared,
       count(*) FILTER (a.score = b.score) AS same_score,
       avg(abs(a.score - b.score)) AS mean_abs_diff, avg(a.score - b.score) AS mean_diff
FROM clean_ratings a JOIN clean_ratings b USING (subject_id)
WHERE a.rater_id < b.rater_id GROUP BY ALL HAVING count(*) >= 5
