-- Each rating against every other by its rater in its cohort.
-- needs: accepted_ratings
SELECT a.subject_id, a.cohort, count(*) FILTER (a.score > b.score) AS wins,
       count(*) FILTER (a.score = b.score AND a.subject_id <> b.subject_id) AS draws,
       count(*) FILTER (a.score < b.score) AS losses,
       (wins + draws / 2) / nullif(wins + draws + losses, 0) AS win_rate
FROM accepted_ratings a JOIN accepted_ratings b USING (rater_id, cohort)
GROUP BY a.subject_id, a.cohort
