-- Clean ratings with the forms merged in.
-- needs: clean_ratings, forms_to_ratings
SELECT rater_id, subject_id,
       if(f.score IS NULL OR f.submitted_at < c.submitted_at, c.score, f.score) AS score,
       greatest(f.submitted_at, c.submitted_at) AS submitted_at,
       CASE WHEN c.score IS NULL THEN 'inserted' WHEN f.score IS NULL THEN 'untouched'
            WHEN f.submitted_at >= c.submitted_at THEN 'updated' ELSE 'stale' END AS outcome
FROM clean_ratings c FULL JOIN forms_to_ratings f USING (rater_id, subject_id)
