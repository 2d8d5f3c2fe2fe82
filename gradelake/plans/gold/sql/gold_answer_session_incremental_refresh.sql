WITH decided AS (SELECT * FROM {{ answer_changes }} WHERE recency = 1),
answers AS (
    SELECT * FROM student_test_answer_details ANTI JOIN decided USING (id)
    UNION ALL BY NAME
    SELECT * FROM decided WHERE op <> 'd'
), earlier AS (
    SELECT 'fact_question_answer' AS table_name, * RENAME (answer_id AS row_id)
    FROM {{ gold_fact_question_answer }}
    UNION ALL BY NAME
    SELECT 'fact_session' AS table_name, * RENAME (session_id AS row_id)
    FROM {{ gold_fact_session }}
), later AS (
    SELECT
        'fact_question_answer' AS table_name,
        answers.id AS row_id,
        submission_id, student_id, test_id, question_id, session_id, is_correct, is_revisited,
        time_taken_seconds,
        submitted_at AS question_submission_timestamp
    FROM answers LEFT JOIN {{ merged_attempts }} AS attempt ON attempt.id = submission_id
    UNION ALL BY NAME
    SELECT
        'fact_session' AS table_name,
        id AS row_id,
        student_id,
        test_id,
        strftime(start_time AT TIME ZONE 'UTC', '%Y%m%d')::INTEGER AS date_id,
        (floor(epoch(end_time)) - floor(epoch(start_time)))::BIGINT AS session_duration_seconds
    FROM {{ merged_sessions }}
), differing AS (
    SELECT
        *,
        CASE WHEN (table_name, row_id) IN (SELECT (table_name, row_id) FROM earlier)
            THEN 'update' ELSE 'insert' END AS action
    FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
    UNION ALL BY NAME
    SELECT table_name, row_id, 'delete' AS action
    FROM earlier ANTI JOIN later USING (table_name, row_id)
)
SELECT
    table_name, row_id, action, student_id, test_id, is_correct, question_submission_timestamp,
    session_duration_seconds
FROM differing
