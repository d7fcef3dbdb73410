-- Ratings sent within 24 hours after a discussion of their subject.
-- needs: submissions
SELECT r.seq AS rating_seq, d.seq AS discussion_seq, subject_id, rater_id, score, discussion_score,
       (epoch_us(submitted_at) - epoch_us(discussed_at)) // 1000000 AS seconds_after
FROM submissions r
JOIN (SELECT DISTINCT * FROM discussions WHERE COLUMNS(*) IS NOT NULL) d USING (subject_id)
WHERE submitted_at > discussed_at AND submitted_at <= discussed_at + INTERVAL 24 HOURS
