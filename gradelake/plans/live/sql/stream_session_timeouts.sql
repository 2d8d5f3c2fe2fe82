SELECT
    id AS session_id,
    student_id,
    test_id,
    start_time + to_minutes(coalesce(ttl_minutes, 30)) AS expires_at
FROM {{ merged_sessions }}
WHERE is_active AND epoch_us(expires_at) < (SELECT 1000 * max(ts_ms) FROM {{ session_changes }})
