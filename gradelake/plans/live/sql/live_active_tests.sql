SELECT test_id, count(*) AS active_sessions, count(DISTINCT student_id) AS active_students
FROM {{ merged_sessions }}
WHERE is_active AND test_id IS NOT NULL
GROUP BY ALL
