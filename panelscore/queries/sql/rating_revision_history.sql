-- The runs of equal scores of each rater and subject.
-- needs: submissions
WITH runs AS (
    SELECT rater_id, subject_id, score, run, count(*) AS submissions, min(seq) AS from_seq
    FROM (SELECT *, row_number() OVER (PARTITION BY rater_id, subject_id ORDER BY seq)
                    - row_number() OVER (PARTITION BY rater_id, subject_id, score ORDER BY seq) AS run
          FROM submissions)
    GROUP BY ALL
)
SELECT rater_id, subject_id, row_number() OVER in_order AS revision, score,
       lag(score) OVER in_order AS previous_score, submissions, from_seq,
       lead(from_seq) OVER in_order AS to_seq
FROM runs WINDOW in_order AS (PARTITION BY rater_id, subject_id ORDER BY from_seq)
