SELECT
    id AS submission_id,
    student_id,
    test_id,
    (
        SELECT min(s.id)
        FROM test_sessions AS s
        WHERE s.student_id = a.student_id AND s.test_id = a.test_id AND s.start_time = a.start_time
    ) AS session_id,
    status_id,
    start_time AS test_start_timestamp,
    submission_time AS test_submission_timestamp,
    is_completed AS is_test_completed,
    is_submitted AS is_test_submitted,
    total_score,
    (floor(epoch(submission_time)) - floor(epoch(start_time)))::BIGINT AS test_duration_seconds,
    test_duration_seconds / 60 AS test_duration_minutes,
    silver_processed_at AS data_processed_at
FROM student_test_submission AS a
