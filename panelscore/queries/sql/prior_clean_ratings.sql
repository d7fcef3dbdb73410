-- Last season's clean ratings.
SELECT * FROM prior_ratings WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rater_id, subject_id ORDER BY seq DESC) = 1
