SELECT
    id AS session_id,
    student_id,
    test_id,
    strftime(start_time AT TIME ZONE 'UTC', '%Y%m%d')::INTEGER AS date_id,
    (floor(epoch(end_time)) - floor(epoch(start_time)))::BIGINT AS session_duration_seconds
FROM test_sessions
