-- The typed entries of the forms, copies counted once.
SELECT form_id, entry_no::INT AS entry_no, rater_id, submitted_at,
       try_cast(regexp_extract(entry.subject_text, '^ *(-?[0-9]{1,18})(\.0+)? *$', 1) AS BIGINT)
           AS subject_id,
       try_cast(regexp_extract(entry.score_text, '^ *(-?[0-9]{1,18})(\.0+)? *$', 1) AS BIGINT)
           AS score
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
      FROM (SELECT DISTINCT * FROM rating_forms))
