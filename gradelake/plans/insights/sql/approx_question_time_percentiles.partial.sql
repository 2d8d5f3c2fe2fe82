SELECT question_id, count(*) AS timed_answers
FROM student_test_answer_details
WHERE question_id IS NOT NULL AND time_taken_seconds IS NOT NULL
GROUP BY ALL
