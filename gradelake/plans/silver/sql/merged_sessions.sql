WITH decided AS (SELECT * FROM {{ session_changes }} WHERE recency = 1)
SELECT
    id, student_id, test_id, start_time, end_time, ttl_minutes, last_active_page, is_active,
    device_type
FROM (
    SELECT * FROM test_sessions ANTI JOIN decided USING (id)
    UNION ALL BY NAME
    SELECT * FROM decided WHERE op <> 'd'
)
