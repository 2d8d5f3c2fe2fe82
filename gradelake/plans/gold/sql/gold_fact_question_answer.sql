SELECT
    answer.id AS answer_id,
    submission_id, student_id, test_id, question_id, session_id, is_correct, is_revisited,
    time_taken_seconds AS time_taken_for_question_seconds,
    submitted_at AS question_submission_timestamp
FROM student_test_answer_details AS answer
LEFT JOIN student_test_submission AS attempt ON attempt.id = submission_id
