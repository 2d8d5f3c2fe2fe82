SELECT
    attempt.id AS submission_id,
    attempt.student_id,
    tests.teacher_id,
    student.start_date AS student_valid_from,
    student.end_date AS student_valid_to,
    student_name,
    teacher.start_date AS teacher_valid_from,
    teacher.end_date AS teacher_valid_to,
    teacher_name
FROM student_test_submission AS attempt
LEFT JOIN tests ON tests.id = test_id
LEFT JOIN student_history AS student
    ON student.student_id = attempt.student_id
    AND student.start_date <= start_time
    AND coalesce(student.end_date, 'infinity') > start_time
LEFT JOIN teacher_history AS teacher
    ON teacher.teacher_id = tests.teacher_id
    AND teacher.start_date <= start_time
    AND coalesce(teacher.end_date, 'infinity') > start_time
QUALIFY row_number() OVER (
    PARTITION BY attempt.id ORDER BY student.start_date DESC, teacher.start_date DESC
) = 1
