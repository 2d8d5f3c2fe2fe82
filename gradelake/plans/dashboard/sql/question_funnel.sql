SELECT
    test_id,
    step AS question_sequence_num,
    question_text,
    students AS students_at_step,
    100 * students / nullif(starters, 0) AS percentage_from_start,
    100 * students / nullif(lag(students, 1, students) OVER (PARTITION BY test_id ORDER BY step), 0)
        AS percentage_from_previous_step
FROM {{ question_steps }}
JOIN (
    SELECT test_id, count(DISTINCT student_id) AS starters FROM student_test_submission GROUP BY ALL
) USING (test_id)
WHERE answers > 0
