WITH steps AS (
    SELECT *, ingestion_timestamp AS t
    FROM {{ last_landed_teacher_changes }} AS c
    WHERE NOT EXISTS (
        SELECT 1 FROM teacher_history
        WHERE teacher_id = c.id AND start_date >= c.ingestion_timestamp
    )
), stored AS (
    SELECT
        h.*,
        s.t,
        h.is_current AND s.id IS NOT NULL AND (
            s.op = 'd'
            OR h.teacher_name IS DISTINCT FROM s.teacher_name
            OR h.email IS DISTINCT FROM s.email
        ) AS closes
    FROM teacher_history AS h LEFT JOIN steps AS s ON s.id = h.teacher_id
)
SELECT
    teacher_id, teacher_name, email, original_created_at, original_updated_at,
    start_date,
    CASE WHEN closes THEN t ELSE end_date END AS end_date,
    is_current AND NOT closes AS is_current
FROM stored
UNION ALL
SELECT id, teacher_name, email, created_at, updated_at, t, NULL, true
FROM steps
WHERE op <> 'd' AND id NOT IN (SELECT teacher_id FROM stored WHERE is_current AND NOT closes)
