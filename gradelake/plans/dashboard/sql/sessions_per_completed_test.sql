SELECT
    *, total_sessions_for_test / unique_students_who_completed AS avg_sessions_per_student_per_test
FROM (
    SELECT
        test_id,
        test_name,
        count(DISTINCT student_id) AS unique_students_who_completed,
        count(DISTINCT session_id) AS total_sessions_for_test
    FROM {{ gold_fact_student_test_attempt }} JOIN tests ON tests.id = test_id
    WHERE is_test_completed
    GROUP BY ALL
)
WHERE unique_students_who_completed > 0
