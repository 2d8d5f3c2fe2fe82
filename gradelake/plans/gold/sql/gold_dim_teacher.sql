SELECT DISTINCT ON (teacher_id) teacher_id, teacher_name, email
FROM teacher_history
WHERE is_current
ORDER BY teacher_id, start_date DESC
