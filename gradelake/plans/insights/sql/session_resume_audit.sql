WITH owned AS (
    SELECT login.*, attempt.id AS submission_id
    FROM test_sessions AS login
    JOIN student_test_submission AS attempt USING (student_id, test_id)
    WHERE attempt.start_time <= login.start_time
    QUALIFY row_number() OVER (
        PARTITION BY login.id ORDER BY attempt.start_time DESC, attempt.id DESC
    ) = 1
), linked AS (
    SELECT
        id AS session_id,
        submission_id,
        test_id,
        lag(id) OVER logins AS previous_session_id,
        lag(last_active_page) OVER logins AS stopped_page
    FROM (SELECT * FROM owned QUALIFY id = min(id) OVER (PARTITION BY submission_id, start_time))
    WINDOW logins AS (PARTITION BY submission_id ORDER BY start_time)
), first_answers AS (
    SELECT session_id, question_id
    FROM student_test_answer_details
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY submitted_at NULLS LAST, id) = 1
), pages AS (
    SELECT
        id AS question_id,
        test_id,
        row_number() OVER (PARTITION BY test_id ORDER BY id)::INTEGER AS resumed_page
    FROM questions
)
SELECT
    session_id, submission_id, previous_session_id, stopped_page, resumed_page,
    CASE
        WHEN resumed_page - stopped_page::BIGINT IN (0, 1) THEN 'resumed'
        WHEN resumed_page < stopped_page THEN 'behind'
        WHEN resumed_page > stopped_page THEN 'ahead'
        ELSE 'unknown'
    END AS verdict
FROM linked
LEFT JOIN first_answers USING (session_id)
LEFT JOIN pages USING (question_id, test_id)
WHERE previous_session_id IS NOT NULL
