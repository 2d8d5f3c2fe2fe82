WITH steps AS (
    SELECT *, ingestion_timestamp AS t
    FROM {{ last_landed_student_changes }} AS c
    WHERE NOT EXISTS (
        SELECT 1 FROM student_history
        WHERE student_id = c.id AND start_date >= c.ingestion_timestamp
    )
), stored AS (
    SELECT
        h.*,
        s.t,
        h.is_current AND s.id IS NOT NULL AND (
            s.op = 'd'
            OR h.student_name IS DISTINCT FROM s.student_name
            OR h.email IS DISTINCT FROM s.email
            OR h.enrollment_date IS DISTINCT FROM s.enrollment_date
        ) AS closes
    FROM student_history AS h LEFT JOIN steps AS s ON s.id = h.student_id
)
SELECT
    student_id, student_name, email, enrollment_date, original_created_at, original_updated_at,
    start_date,
    CASE WHEN closes THEN t ELSE end_date END AS end_date,
    is_current AND NOT closes AS is_current
FROM stored
UNION ALL
SELECT id, student_name, email, enrollment_date, created_at, updated_at, t, NULL, true
FROM steps
WHERE op <> 'd' AND id NOT IN (SELECT student_id FROM stored WHERE is_current AND NOT closes)
