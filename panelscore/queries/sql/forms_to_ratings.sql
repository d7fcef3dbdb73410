-- The last usable entry of each rater and subject.
-- needs: form_entries
SELECT rater_id, subject_id, score, submitted_at, form_id, entry_no
FROM form_entries WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rater_id, subject_id ORDER BY form_id DESC, entry_no DESC) = 1
