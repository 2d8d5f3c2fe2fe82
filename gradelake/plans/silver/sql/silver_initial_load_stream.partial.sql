SELECT id, student_id, test_id, start_time, end_time, ttl_minutes, last_active_page, is_active
FROM {{ session_changes }}
WHERE recency = 1 AND op <> 'd'
