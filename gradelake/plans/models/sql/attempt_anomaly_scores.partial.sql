SELECT attempt.id AS submission_id, student_id, test_id, count(answer.id) AS answers
FROM student_test_submission AS attempt
LEFT JOIN student_test_answer_details AS answer ON answer.submission_id = attempt.id
GROUP BY ALL
