-- Agreement between the rankings of every two methods.
-- needs: subject_centered_mean, pooled_method_leaderboard, subject_scores
WITH scores AS (
    SELECT 'centered' AS method, subject_id, centered_score AS score FROM subject_centered_mean
    UNION ALL SELECT 'pooled', subject_id, round(pooled_score, 9) FROM pooled_method_leaderboard
    UNION ALL SELECT 'unweighted', subject_id, round(unweighted_score, 9) FROM subject_scores
    UNION ALL SELECT 'weighted', subject_id, round(weighted_score, 9) FROM subject_scores
), places AS (
    SELECT method, subject_id, (rank() OVER upward + count(*) OVER upward) / 2 AS place
    FROM scores WINDOW upward AS (PARTITION BY method ORDER BY score)
)
SELECT a.method AS method_a, b.method AS method_b, count(*) AS num_subjects,
       round(nullif(corr(a.place, b.place), 'nan'), 9) AS rank_correlation,
       avg(abs(a.place - b.place)) AS mean_shift, max(abs(a.place - b.place)) AS max_shift
FROM places a JOIN places b ON a.subject_id = b.subject_id AND a.method < b.method GROUP BY ALL
