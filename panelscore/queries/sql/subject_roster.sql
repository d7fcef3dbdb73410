-- The last complete listing of each subject.
SELECT * FROM subjects
WHERE subject_id IS NOT NULL AND subject_name IS NOT NULL AND cohort IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY seq DESC) = 1
