SELECT
    s.id AS session_id,
    student_id,
    test_id,
    (SELECT test_name FROM tests WHERE tests.id = s.test_id) AS test_name,
    start_time AS session_start_time,
    end_time AS session_end_time,
    ttl_minutes AS session_ttl_minutes,
    (floor(epoch(end_time)) - floor(epoch(start_time)))::BIGINT AS actual_session_duration_seconds,
    last_active_page,
    is_active,
    (SELECT count(DISTINCT question_id) FROM student_test_answer_details WHERE session_id = s.id)
        AS questions_answered_in_session
FROM test_sessions AS s
