WITH exams AS (
    SELECT
        test_id,
        count(DISTINCT student_id) AS starters,
        count(DISTINCT student_id) FILTER (is_submitted) AS submitters,
        (SELECT count(*) FROM questions WHERE questions.test_id = attempt.test_id) AS pages
    FROM student_test_submission AS attempt
    GROUP BY test_id
), steps AS (
    SELECT test_id, step, 'question' AS step_kind, question_id, students FROM {{ question_steps }}
    UNION ALL SELECT test_id, 0, 'started', NULL, starters FROM exams
    UNION ALL SELECT test_id, pages + 1, 'submitted', NULL, submitters FROM exams
)
SELECT
    test_id,
    step::INTEGER AS step_number,
    step_kind,
    question_id,
    students AS students_at_step,
    100 * students / nullif(starters, 0) AS percentage_from_start,
    100 * students / nullif(lag(students, 1, students) OVER (PARTITION BY test_id ORDER BY step), 0)
        AS percentage_from_previous_step
FROM steps JOIN exams USING (test_id)
