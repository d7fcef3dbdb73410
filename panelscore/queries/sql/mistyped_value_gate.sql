-- The values on the forms that are neither blank nor whole numbers.
-- needs: form_entries, forms_to_ratings
WITH sent AS (
    SELECT form_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
    FROM (SELECT DISTINCT * FROM rating_forms)
), checked AS (
    SELECT form_id, entry_no, rater_id, subject_id,
           unnest(['subject_id', 'score']) AS column_name,
           unnest([entry.subject_text, entry.score_text]) AS raw_value,
           unnest([subject_id, score]) AS typed
    FROM sent JOIN form_entries USING (form_id, entry_no)
)
SELECT c.form_id, c.entry_no, column_name, raw_value, rater_id, score AS standing_score
FROM checked c LEFT JOIN forms_to_ratings USING (rater_id, subject_id)
WHERE typed IS NULL AND raw_value NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
