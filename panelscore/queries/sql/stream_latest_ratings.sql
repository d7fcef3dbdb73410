-- The current score of each rater and subject.
-- needs: submissions
SELECT rater_id, subject_id, max(seq) AS seq, arg_max(score, seq) AS score, count(*) AS submissions
FROM submissions GROUP BY ALL
