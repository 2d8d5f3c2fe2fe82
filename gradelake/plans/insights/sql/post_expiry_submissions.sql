SELECT
    answer.id AS answer_id,
    submission_id, session_id, student_id, test_id, submitted_at,
    start_time + to_minutes(coalesce(ttl_minutes, 30)) AS expires_at,
    (epoch_us(submitted_at) - epoch_us(expires_at)) / 1e6 AS seconds_late
FROM student_test_answer_details AS answer JOIN test_sessions ON test_sessions.id = session_id
WHERE submitted_at > expires_at
