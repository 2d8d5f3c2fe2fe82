WITH submitted AS (SELECT status_id FROM student_test_submission WHERE is_submitted)
SELECT
    status_name,
    count(*) AS count_of_failed_submissions,
    100 * count(*) / (SELECT count(*) FROM submitted) AS percentage_of_total_submitted
FROM submitted JOIN {{ failure_statuses }} USING (status_id)
GROUP BY status_name
