SELECT
    ['teacher_day', 'teacher', 'day', 'total'][1 + grouping(teacher_id, start_day)] AS level,
    teacher_id,
    start_day,
    count(*) AS started,
    count(*) FILTER (is_completed) AS completed,
    count(DISTINCT student_id) AS students
FROM (
    SELECT teacher_id, (start_time AT TIME ZONE 'UTC')::DATE AS start_day, student_id, is_completed
    FROM student_test_submission JOIN tests ON tests.id = test_id
)
GROUP BY CUBE (teacher_id, start_day)
HAVING started > 0
