-- Each rater's scores against their peers' means.
-- needs: clean_ratings
SELECT rater_id, count(*) AS compared, round(avg(score - peer_mean), 9) AS mean_gap,
       round(avg(abs(score - peer_mean)), 9) AS mean_abs_gap,
       if(count(*) >= 3 AND count(DISTINCT score) > 1 AND count(DISTINCT peer_mean) > 1,
          round(corr(score, peer_mean), 9), NULL) AS correlation
FROM (
    SELECT a.rater_id, subject_id, a.score, sum(b.score) / count(*) AS peer_mean
    FROM clean_ratings a JOIN clean_ratings b USING (subject_id)
    WHERE a.rater_id <> b.rater_id GROUP BY ALL
) GROUP BY rater_id
