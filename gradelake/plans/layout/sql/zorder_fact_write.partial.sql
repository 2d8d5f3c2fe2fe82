SELECT id AS submission_id, test_id, student_id FROM student_test_submission
