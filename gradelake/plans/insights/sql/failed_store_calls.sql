SELECT
    test_id,
    count(*) AS attempts,
    count(*) FILTER (status_name = 'store_call_failed') AS failed_store_calls,
    count(DISTINCT student_id) FILTER (status_name = 'store_call_failed') AS affected_students,
    100 * failed_store_calls / attempts AS percentage_failed
FROM student_test_submission LEFT JOIN statuses ON statuses.id = status_id
GROUP BY test_id
