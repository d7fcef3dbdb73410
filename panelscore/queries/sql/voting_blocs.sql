-- Raters connected by nearly identical scores.
-- needs: rater_pair_agreement
WITH RECURSIVE links AS (
    SELECT unnest([rater_a, rater_b]) AS rater_id, unnest([rater_b, rater_a]) AS other
    FROM rater_pair_agreement WHERE shared >= 10 AND 10 * same_score >= 9 * shared
), reach AS (
    SELECT rater_id, rater_id AS reached FROM links
    UNION
    SELECT reach.rater_id, other FROM reach JOIN links ON links.rater_id = reached
)
SELECT * FROM (SELECT rater_id, min(reached) AS bloc_id, count(*) AS bloc_size FROM reach GROUP BY ALL)
JOIN (SELECT rater_id, count(*) AS links FROM links GROUP BY ALL) USING (rater_id)
