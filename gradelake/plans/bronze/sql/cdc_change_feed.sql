SELECT
    partition,
    "offset",
    op,
    CASE op WHEN 'd' THEN 'delete' ELSE 'upsert' END AS action,
    ts_ms,
    ingestion_timestamp AS event_timestamp,
    id, student_id, test_id, status_id, start_time, submission_time,
    is_completed, is_submitted, total_score, previous_status_id
FROM {{ attempt_changes }}
