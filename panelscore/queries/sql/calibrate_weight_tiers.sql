-- Tiers at quantiles of last season's deviations.
-- needs: prior_deviation
SELECT * FROM (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS tier,
           unnest([0.5, 0.75, 0.85, 0.9, 0.95, 0.99])::DOUBLE AS quantile,
           round(unnest(cutoffs), 9) AS cutoff,
           unnest([1, 0.9, 0.8, 0.7, 0.6, 0.4])::DOUBLE AS weight
    FROM (SELECT quantile_cont(deviation, [0.5, 0.75, 0.85, 0.9, 0.95, 0.99]) AS cutoffs
          FROM prior_deviation)
) WHERE cutoff IS NOT NULL
