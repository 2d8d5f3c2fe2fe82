SELECT (submission_time AT TIME ZONE 'UTC')::DATE AS completion_date, count(*) AS completed_tests
FROM student_test_submission
WHERE is_completed
GROUP BY ALL
