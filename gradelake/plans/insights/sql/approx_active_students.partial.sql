SELECT (start_time AT TIME ZONE 'UTC')::DATE AS activity_date, count(*) AS sessions
FROM test_sessions
WHERE start_time IS NOT NULL AND student_id IS NOT NULL
GROUP BY ALL
