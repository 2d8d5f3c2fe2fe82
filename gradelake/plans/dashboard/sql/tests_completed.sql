SELECT count(DISTINCT id) FILTER (is_completed) AS total_tests_completed
FROM student_test_submission
