WITH compared AS (
    SELECT
        c.id,
        c.op,
        h.student_id IS NOT NULL AS is_known,
        [
            name FOR name IN [
                CASE WHEN c.student_name IS DISTINCT FROM h.student_name THEN 'student_name' END,
                CASE WHEN c.email IS DISTINCT FROM h.email THEN 'email' END,
                CASE WHEN c.enrollment_date IS DISTINCT FROM h.enrollment_date
                    THEN 'enrollment_date' END
            ] IF name IS NOT NULL
        ] AS differing
    FROM {{ last_landed_student_changes }} AS c
    LEFT JOIN {{ gold_dim_student }} AS h ON h.student_id = c.id
)
SELECT
    id AS student_id,
    CASE
        WHEN op = 'd' THEN CASE WHEN is_known THEN 'deleted' ELSE 'absent' END
        WHEN NOT is_known THEN 'new'
        WHEN len(differing) > 0 THEN 'changed'
        ELSE 'unchanged'
    END AS verdict,
    CASE WHEN verdict = 'changed' THEN differing ELSE [] END AS changed_columns
FROM compared
