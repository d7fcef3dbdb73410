-- The verdict on each score file.
-- needs: score_file_rows
SELECT file_name, ok AS header_ok, count(*) FILTER (row_no > 0) AS data_rows,
       if(ok, count(*) FILTER (row_no > 0 AND malformed), NULL) AS malformed_rows,
       if(ok, count(*) FILTER (NOT malformed AND NOT complete), NULL) AS incomplete_rows,
       if(ok, count(*) FILTER (NOT malformed AND complete), NULL) AS complete_rows
FROM (SELECT *, coalesce(header_ok, false) AS ok
      FROM (SELECT DISTINCT file_name FROM rating_file_lines)
      LEFT JOIN score_file_rows USING (file_name))
GROUP BY file_name, ok
