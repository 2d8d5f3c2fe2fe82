-- The valid changes of answers, with typed fields. The one with recency 1 decides its id.
SELECT
    * EXCLUDE (image, value),
    row_number() OVER (
        PARTITION BY id ORDER BY ts_ms DESC, "offset" DESC, partition DESC, ingestion_timestamp DESC
    ) AS recency,
    CASE WHEN json_type(image, 'submission_id') LIKE '%BIGINT'
        THEN try_cast(image ->> 'submission_id' AS BIGINT) END AS submission_id,
    CASE WHEN json_type(image, 'question_id') LIKE '%BIGINT'
        THEN try_cast(image ->> 'question_id' AS BIGINT) END AS question_id,
    CASE WHEN json_type(image, 'session_id') LIKE '%BIGINT'
        THEN try_cast(image ->> 'session_id' AS BIGINT) END AS session_id,
    CASE WHEN json_type(image, 'is_correct') = 'BOOLEAN'
        THEN (image ->> 'is_correct') = 'true' END AS is_correct,
    CASE WHEN json_type(image, 'is_revisited') = 'BOOLEAN'
        THEN (image ->> 'is_revisited') = 'true' END AS is_revisited,
    CASE WHEN json_type(image, 'time_taken_seconds') LIKE '%BIGINT'
        THEN try_cast(image ->> 'time_taken_seconds' AS INTEGER) END AS time_taken_seconds,
    CASE WHEN regexp_full_match(image ->> 'submitted_at', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
        THEN try_cast(image ->> 'submitted_at' AS TIMESTAMPTZ) END AS submitted_at
FROM {{ valid_changes }}
WHERE topic = 'cdc.app.student_test_answer_details'
