WITH versions AS (
    SELECT
        *,
        lead(start_date) OVER entity AS next_start,
        bool_or(is_current) OVER (
            entity ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS later_is_current
    FROM (
        SELECT 'student' AS dimension, student_id AS entity_id, start_date, end_date, is_current
        FROM student_history
        UNION ALL
        SELECT 'teacher', teacher_id, start_date, end_date, is_current FROM teacher_history
    )
    WINDOW entity AS (PARTITION BY dimension, entity_id ORDER BY start_date)
)
SELECT dimension, entity_id, start_date, problem
FROM versions, LATERAL (
    VALUES
        ('inverted', end_date <= start_date),
        ('flag_mismatch', is_current <> (end_date IS NULL)),
        ('overlap', coalesce(end_date, 'infinity') > next_start),
        ('gap', end_date < next_start),
        ('extra_current', is_current AND later_is_current)
) AS checks (problem, applies)
WHERE applies
