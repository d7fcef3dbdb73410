-- Mean scores of all subjects.
-- needs: score_summary
SELECT * EXCLUDE (scope, cohort) FROM score_summary WHERE scope = 'all'
