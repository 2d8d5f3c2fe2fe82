SELECT
    student_id,
    count(*) AS attempts,
    count(*) FILTER (is_completed) / count(*) AS completion_rate,
    (SELECT count(*) FROM test_sessions AS s WHERE s.student_id = a.student_id) / count(*)
        AS sessions_per_attempt
FROM student_test_submission AS a
WHERE student_id IS NOT NULL
GROUP BY student_id
