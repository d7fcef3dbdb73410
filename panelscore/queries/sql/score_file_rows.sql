-- The non-empty lines of the score files, bound to their file's header.
WITH trimmed AS (
    SELECT file_name, line_no,
           rtrim(if(line_no = min(line_no) OVER (PARTITION BY file_name),
                    regexp_replace(line_text, '^\x{FEFF}', ''), line_text), chr(13)) || ',' AS line
    FROM rating_file_lines
), parted AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_no,
           if(regexp_full_match(line, '(("([^"]|"")*"|[^",]*),)+'),
              [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",]*),', 1)], NULL) AS fields
    FROM trimmed WHERE line <> ','
), bound AS (
    SELECT *, first_value(fields) OVER (PARTITION BY file_name ORDER BY row_no) AS titles,
           [if(field IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                         '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                         'nan', 'null'), NULL, field) FOR field IN fields] AS cells
    FROM parted
), texts AS (
    SELECT *, cells[list_position(titles, 'subject_id')] AS subject_text,
           cells[list_position(titles, 'score')] AS score_text
    FROM bound
)
SELECT file_name, row_no, cells[list_position(titles, 'rater_id')] AS rater_id,
       try_cast(regexp_extract(subject_text, '^ *(-?[0-9]{1,18})(\.0+)? *$', 1) AS BIGINT)
           AS subject_id,
       try_cast(regexp_extract(score_text, '^ *(-?[0-9]{1,18})(\.0+)? *$', 1) AS BIGINT) AS score,
       list_count(cells) = len(titles) AS complete,
       list_sort([title FOR title IN titles IF title IN ('rater_id', 'score', 'subject_id')])
           IS NOT DISTINCT FROM ['rater_id', 'score', 'subject_id'] AS header_ok,
       fields IS NULL OR len(fields) > len(titles) OR (score IS NULL) <> (score_text IS NULL)
           OR (subject_id IS NULL) <> (subject_text IS NULL) AS malformed
FROM texts
