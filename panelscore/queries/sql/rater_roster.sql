-- The last complete listing of each rater.
SELECT * FROM raters WHERE rater_id IS NOT NULL AND rater_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rater_id ORDER BY seq DESC) = 1
