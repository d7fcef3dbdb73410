-- The last complete rating of each rater and subject.
-- needs: drop_incomplete
SELECT * FROM drop_incomplete
QUALIFY row_number() OVER (PARTITION BY rater_id, subject_id ORDER BY seq DESC) = 1
