SELECT
    count(DISTINCT student_id) AS live_students,
    count(*) AS active_sessions,
    count(DISTINCT test_id) AS active_tests
FROM {{ merged_sessions }}
WHERE is_active
