-- The valid changes of attempts, with typed fields. The one with recency 1 decides its id.
SELECT
    * EXCLUDE (image, value),
    row_number() OVER (
        PARTITION BY id ORDER BY ts_ms DESC, "offset" DESC, partition DESC, ingestion_timestamp DESC
    ) AS recency,
    CASE WHEN json_type(image, 'student_id') LIKE '%BIGINT'
        THEN try_cast(image ->> 'student_id' AS BIGINT) END AS student_id,
    CASE WHEN json_type(image, 'test_id') LIKE '%BIGINT'
        THEN try_cast(image ->> 'test_id' AS BIGINT) END AS test_id,
    CASE WHEN json_type(image, 'status_id') LIKE '%BIGINT'
        THEN try_cast(image ->> 'status_id' AS BIGINT) END AS status_id,
    CASE WHEN regexp_full_match(image ->> 'start_time', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
        THEN try_cast(image ->> 'start_time' AS TIMESTAMPTZ) END AS start_time,
    CASE WHEN regexp_full_match(image ->> 'submission_time', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
        THEN try_cast(image ->> 'submission_time' AS TIMESTAMPTZ) END AS submission_time,
    CASE WHEN json_type(image, 'is_completed') = 'BOOLEAN'
        THEN (image ->> 'is_completed') = 'true' END AS is_completed,
    CASE WHEN json_type(image, 'is_submitted') = 'BOOLEAN'
        THEN (image ->> 'is_submitted') = 'true' END AS is_submitted,
    CASE WHEN json_type(image, 'total_score') LIKE '%BIGINT'
        THEN try_cast(image ->> 'total_score' AS INTEGER) END AS total_score,
    CASE WHEN json_type(value, '$.before.status_id') LIKE '%BIGINT'
        THEN try_cast(value ->> '$.before.status_id' AS BIGINT) END AS previous_status_id
FROM {{ valid_changes }}
WHERE topic = 'cdc.app.student_test_submission'
