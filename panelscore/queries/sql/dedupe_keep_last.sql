-- The last row of each rater and subject.
SELECT * FROM ratings
QUALIFY row_number() OVER (PARTITION BY rater_id, subject_id ORDER BY seq DESC) = 1
