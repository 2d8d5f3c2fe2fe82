-- The valid changes of sessions, with typed fields. The one with recency 1 decides its id.
SELECT
    * EXCLUDE (image, value),
    row_number() OVER (
        PARTITION BY id ORDER BY ts_ms DESC, "offset" DESC, partition DESC, ingestion_timestamp DESC
    ) AS recency,
    CASE WHEN json_type(image, 'student_id') LIKE '%BIGINT'
        THEN try_cast(image ->> 'student_id' AS BIGINT) END AS student_id,
    CASE WHEN json_type(image, 'test_id') LIKE '%BIGINT'
        THEN try_cast(image ->> 'test_id' AS BIGINT) END AS test_id,
    CASE WHEN regexp_full_match(image ->> 'start_time', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
        THEN try_cast(image ->> 'start_time' AS TIMESTAMPTZ) END AS start_time,
    CASE WHEN regexp_full_match(image ->> 'end_time', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
        THEN try_cast(image ->> 'end_time' AS TIMESTAMPTZ) END AS end_time,
    CASE WHEN json_type(image, 'ttl_minutes') LIKE '%BIGINT'
        THEN try_cast(image ->> 'ttl_minutes' AS INTEGER) END AS ttl_minutes,
    CASE WHEN json_type(image, 'last_active_page') LIKE '%BIGINT'
        THEN try_cast(image ->> 'last_active_page' AS INTEGER) END AS last_active_page,
    CASE WHEN json_type(image, 'is_active') = 'BOOLEAN'
        THEN (image ->> 'is_active') = 'true' END AS is_active,
    CASE WHEN json_type(image, 'device_type') = 'VARCHAR'
        THEN image ->> 'device_type' END AS device_type
FROM {{ valid_changes }}
WHERE topic = 'cdc.app.test_sessions'
