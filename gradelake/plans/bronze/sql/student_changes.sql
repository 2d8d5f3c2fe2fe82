-- The valid changes of students, with typed fields. The one with recency 1 decides its id.
SELECT
    * EXCLUDE (image, value),
    row_number() OVER (
        PARTITION BY id ORDER BY ts_ms DESC, "offset" DESC, partition DESC, ingestion_timestamp DESC
    ) AS recency,
    CASE WHEN json_type(image, 'student_name') = 'VARCHAR'
        THEN image ->> 'student_name' END AS student_name,
    CASE WHEN json_type(image, 'email') = 'VARCHAR'
        THEN image ->> 'email' END AS email,
    CASE WHEN regexp_full_match(image ->> 'enrollment_date', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
        THEN try_cast(image ->> 'enrollment_date' AS TIMESTAMPTZ) END AS enrollment_date,
    CASE WHEN regexp_full_match(image ->> 'created_at', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
        THEN try_cast(image ->> 'created_at' AS TIMESTAMPTZ) END AS created_at,
    CASE WHEN regexp_full_match(image ->> 'updated_at', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
        THEN try_cast(image ->> 'updated_at' AS TIMESTAMPTZ) END AS updated_at
FROM {{ valid_changes }}
WHERE topic = 'cdc.app.students'
