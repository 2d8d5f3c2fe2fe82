SELECT
    test_id,
    count(DISTINCT student_id) AS completing_students,
    count(test_sessions.id) AS sessions_used,
    sessions_used / completing_students AS avg_sessions_per_student
FROM (SELECT DISTINCT student_id, test_id FROM student_test_submission WHERE is_completed)
LEFT JOIN test_sessions USING (student_id, test_id)
WHERE student_id IS NOT NULL AND test_id IS NOT NULL
GROUP BY test_id
