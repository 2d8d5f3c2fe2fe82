SELECT
    test_id,
    test_name,
    count(*) AS total_submitted_attempts,
    count(*) FILTER (submission_time <= deadline) AS submitted_on_time_count,
    count(*) FILTER (submission_time > deadline) AS submitted_late_count,
    100 * submitted_on_time_count / count(*) AS percentage_submitted_on_time
FROM student_test_submission JOIN tests ON tests.id = test_id
WHERE is_submitted
GROUP BY test_id, test_name
