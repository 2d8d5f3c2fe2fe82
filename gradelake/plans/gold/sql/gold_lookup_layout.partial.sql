SELECT 'fact_student_test_attempt' AS table_name, id AS row_id, test_id, id AS submission_id
FROM student_test_submission
UNION ALL
SELECT 'fact_question_answer', answer_id, test_id, submission_id
FROM {{ gold_fact_question_answer }}
