WITH changes AS (
    SELECT * FROM {{ attempt_changes }}
), updates AS (
    SELECT * FROM {{ valid_changes }} WHERE op = 'u' AND json_type(value, '$.before') = 'OBJECT'
), before_images AS (
    -- Here bronze_changes holds each update's before image as if it were a snapshot read.
    WITH bronze_changes AS (
        SELECT
            topic, partition, "offset", ingestion_timestamp,
            json_object(
                'op', 'r',
                'ts_ms', ts_ms,
                'after', json_merge_patch(value -> '$.before', json_object('id', id))
            )::VARCHAR AS value
        FROM updates
    )
    SELECT * FROM {{ attempt_changes }}
)
SELECT
    c.id,
    c.partition,
    c."offset",
    c.ts_ms,
    p.ts_ms AS previous_ts_ms,
    [
        name FOR name IN [
            CASE WHEN b.student_id <> p.student_id THEN 'student_id' END,
            CASE WHEN b.test_id <> p.test_id THEN 'test_id' END,
            CASE WHEN b.status_id <> p.status_id THEN 'status_id' END,
            CASE WHEN b.start_time <> p.start_time THEN 'start_time' END,
            CASE WHEN b.submission_time <> p.submission_time THEN 'submission_time' END,
            CASE WHEN b.is_completed <> p.is_completed THEN 'is_completed' END,
            CASE WHEN b.is_submitted <> p.is_submitted THEN 'is_submitted' END,
            CASE WHEN b.total_score <> p.total_score THEN 'total_score' END
        ] IF name IS NOT NULL
    ] AS differing_columns
FROM changes AS c
JOIN before_images AS b ON b.partition = c.partition AND b."offset" = c."offset"
JOIN changes AS p ON p.id = c.id AND p.recency = c.recency + 1
WHERE len(differing_columns) > 0
