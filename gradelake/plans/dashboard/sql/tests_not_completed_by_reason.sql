SELECT status_name AS completion_reason, count(*) AS num_tests_not_completed
FROM student_test_submission JOIN statuses ON statuses.id = status_id
WHERE NOT is_completed
GROUP BY ALL
