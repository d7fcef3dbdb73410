-- The checks of a strict run.
-- needs: orphan_raters, orphan_subjects, roster_conflicts
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS run_allowed
FROM (
    SELECT 'unknown_rater' AS check_name, count(*) AS violations FROM orphan_raters
    UNION ALL SELECT 'unknown_subject', count(*) FROM orphan_subjects
    UNION ALL SELECT 'repeated_rater', count(*) FROM roster_conflicts WHERE kind = 'rater'
    UNION ALL SELECT 'repeated_subject', count(*) FROM roster_conflicts WHERE kind = 'subject'
    UNION ALL SELECT 'incomplete_rater', count(*) FROM raters
        WHERE rater_id IS NULL OR rater_name IS NULL
    UNION ALL SELECT 'incomplete_subject', count(*) FROM subjects
        WHERE subject_id IS NULL OR subject_name IS NULL OR cohort IS NULL
)
