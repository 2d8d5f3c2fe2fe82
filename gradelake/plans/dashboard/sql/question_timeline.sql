WITH answers AS (
    SELECT
        answer.*,
        student_id,
        question_text,
        start_time,
        lag(submitted_at, 1, start_time) OVER (
            PARTITION BY submission_id ORDER BY submitted_at NULLS FIRST, answer.id
        ) AS last_action
    FROM student_test_answer_details AS answer
    JOIN questions ON questions.id = question_id
    JOIN student_test_submission AS attempt ON attempt.id = submission_id
)
SELECT
    id AS answer_id,
    submission_id,
    student_id,
    question_text,
    submitted_at AS question_submission_timestamp,
    time_taken_seconds AS time_on_current_question_seconds,
    coalesce((floor(epoch(submitted_at)) - floor(epoch(last_action)))::BIGINT, 0)
        AS time_since_last_action_seconds,
    (floor(epoch(submitted_at)) - floor(epoch(start_time)))::BIGINT AS time_from_test_start_seconds
FROM answers
