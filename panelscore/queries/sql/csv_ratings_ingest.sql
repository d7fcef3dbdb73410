-- The well-formed rows of the accepted score files.
-- needs: score_file_rows
SELECT file_name, row_no, rater_id, subject_id, score, complete
FROM score_file_rows WHERE header_ok AND row_no > 0 AND NOT malformed
