SELECT
    test_id,
    count(*) AS attempts,
    count(test_duration_seconds) AS timed_attempts,
    avg(test_duration_seconds) AS avg_duration_seconds,
    min(test_duration_seconds) AS min_duration_seconds,
    max(test_duration_seconds) AS max_duration_seconds
FROM {{ gold_fact_student_test_attempt }}
GROUP BY ALL
