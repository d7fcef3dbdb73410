-- Mean scores per cohort.
-- needs: score_summary
SELECT * EXCLUDE (scope) FROM score_summary WHERE scope = 'cohort'
