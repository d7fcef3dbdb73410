-- The rater report, which a trip through CSV leaves unchanged.
-- needs: rater_report
SELECT * FROM rater_report
