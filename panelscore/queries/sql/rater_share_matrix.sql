-- Each rater's distribution per cohort.
-- needs: accepted_ratings
SELECT rater_id, cohort,
       avg((score = 1)::INT) AS share_1, avg((score = 2)::INT) AS share_2,
       avg((score = 3)::INT) AS share_3, avg((score = 4)::INT) AS share_4,
       avg((score = 5)::INT) AS share_5, avg((score NOT BETWEEN 1 AND 5)::INT) AS share_other
FROM accepted_ratings GROUP BY ALL
