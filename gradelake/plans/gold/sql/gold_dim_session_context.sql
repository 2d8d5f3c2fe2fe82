SELECT * EXCLUDE (silver_processed_at) RENAME (
    id AS session_id,
    start_time AS session_start_time,
    end_time AS session_end_time,
    ttl_minutes AS session_ttl_minutes
)
FROM test_sessions
