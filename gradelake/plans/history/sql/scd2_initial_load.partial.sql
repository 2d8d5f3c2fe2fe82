SELECT
    id AS student_id,
    student_name,
    email,
    enrollment_date,
    created_at AS original_created_at,
    updated_at AS original_updated_at,
    ingestion_timestamp AS start_date,
    NULL::TIMESTAMPTZ AS end_date,
    true AS is_current
FROM {{ last_landed_student_changes }}
WHERE op <> 'd'
