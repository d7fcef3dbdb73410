-- How affiliations score their own and other subjects.
-- needs: accepted_ratings
WITH tagged AS (
    SELECT subject_id, a.cohort, rater_id, score, r.affiliation,
           coalesce(r.affiliation = s.affiliation, false) AS own
    FROM accepted_ratings a JOIN rater_roster r USING (rater_id)
    JOIN subject_roster s USING (subject_id)
), gaps AS (
    SELECT a.subject_id, a.rater_id, a.affiliation, a.cohort, a.own, avg(a.score - b.score) AS gap
    FROM tagged a JOIN tagged b USING (subject_id)
    WHERE a.affiliation IS NOT NULL AND a.affiliation IS DISTINCT FROM b.affiliation GROUP BY ALL
)
SELECT affiliation, cohort, count(*) FILTER (own) AS own_ratings,
       count(*) FILTER (NOT own) AS other_ratings, round(avg(gap) FILTER (own), 9) AS own_gap,
       round(avg(gap) FILTER (NOT own), 9) AS other_gap,
       own_ratings >= 10 AND other_ratings >= 10 AND own_gap >= 0.25 AND other_gap <= -0.25 AS suspect
FROM gaps GROUP BY affiliation, cohort
