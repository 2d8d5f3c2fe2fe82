WITH stopped AS (
    SELECT student_id, test_id
    FROM student_test_submission
    WHERE NOT is_completed AND student_id IS NOT NULL AND test_id IS NOT NULL
    EXCEPT
    SELECT student_id, test_id FROM student_test_submission WHERE is_completed
), last_logins AS (
    SELECT DISTINCT ON (student_id, test_id) student_id, test_id, last_active_page AS stop_page
    FROM test_sessions
    ORDER BY student_id, test_id, start_time DESC NULLS LAST, id DESC
)
SELECT
    test_id,
    stop_page,
    count(*) AS students,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY test_id) AS percentage_of_stopped
FROM stopped LEFT JOIN last_logins USING (student_id, test_id)
GROUP BY test_id, stop_page
