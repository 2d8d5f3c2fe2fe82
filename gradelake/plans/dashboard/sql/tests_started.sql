SELECT count(DISTINCT id) AS total_tests_started FROM student_test_submission
