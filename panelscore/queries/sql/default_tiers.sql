-- The deviations, above one bound and up to the other, that earn each weight in hundredths.
SELECT above::DOUBLE AS above, up_to::DOUBLE AS up_to, weight_pct
FROM (VALUES (-1, 0.5512, 100), (0.5512, 0.6862, 90), (0.6862, 0.8023, 85),
             (0.8023, 1.0166, 60), (1.0166, 1.2798, 45), (1.2798, 2, 30)
) AS tiers(above, up_to, weight_pct)
