-- What cleaning removes.
-- needs: clean_ratings
SELECT rows_in, rows_in - complete_rows AS null_rows, complete_rows,
       complete_rows - rows_out AS duplicate_rows, rows_out
FROM (SELECT (SELECT count(*) FROM ratings) AS rows_in,
             (SELECT count(*) FROM drop_incomplete) AS complete_rows,
             (SELECT count(*) FROM clean_ratings) AS rows_out)
