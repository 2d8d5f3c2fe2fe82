SELECT
    avg(session_duration_seconds) AS avg_session_duration_seconds,
    count(*) AS total_sessions,
    count(DISTINCT test_id) AS total_tests_engaged,
    count(*) / nullif(count(DISTINCT student_id), 0) AS avg_sessions_per_student_overall
FROM {{ gold_fact_session }}
