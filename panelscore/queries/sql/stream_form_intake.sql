-- Every entry of the forms with its status.
-- needs: form_entries
SELECT form_id, entry_no, rater_id, subject_id, score,
       CASE WHEN rater_id IS NULL OR submitted_at IS NULL THEN 'bad_form'
            WHEN subject_id IS NULL THEN 'bad_subject' WHEN score IS NULL THEN 'bad_score'
            ELSE 'ok' END AS status
FROM form_entries
