SELECT DISTINCT ON (student_id) student_id, student_name, email, enrollment_date
FROM student_history
WHERE is_current
ORDER BY student_id, start_date DESC
