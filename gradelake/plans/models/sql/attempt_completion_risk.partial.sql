SELECT id AS submission_id
FROM student_test_submission
WHERE start_time >= TIMESTAMPTZ '2025-03-03 00:00:00+00'
