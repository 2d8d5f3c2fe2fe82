SELECT attempts.*, openings.session_id
FROM {{ merged_attempts }} AS attempts
LEFT JOIN (
    SELECT student_id, test_id, start_time, min(id) AS session_id
    FROM {{ merged_sessions }}
    GROUP BY ALL
) AS openings USING (student_id, test_id, start_time)
