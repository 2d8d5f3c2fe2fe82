WITH uses (table_name, column_name, value, is_known) AS (
    SELECT 'student_test_submission', 'student_id', student_id,
        student_id IN (SELECT student_id FROM student_history)
    FROM student_test_submission
    UNION ALL
    SELECT 'student_test_submission', 'test_id', test_id,
        test_id IN (SELECT id FROM tests)
    FROM student_test_submission
    UNION ALL
    SELECT 'student_test_submission', 'status_id', status_id,
        status_id IN (SELECT id FROM statuses)
    FROM student_test_submission
    UNION ALL
    SELECT 'student_test_answer_details', 'submission_id', submission_id,
        submission_id IN (SELECT id FROM student_test_submission)
    FROM student_test_answer_details
    UNION ALL
    SELECT 'student_test_answer_details', 'question_id', question_id,
        question_id IN (SELECT id FROM questions)
    FROM student_test_answer_details
    UNION ALL
    SELECT 'student_test_answer_details', 'session_id', session_id,
        session_id IN (SELECT id FROM test_sessions)
    FROM student_test_answer_details
    UNION ALL
    SELECT 'test_sessions', 'student_id', student_id,
        student_id IN (SELECT student_id FROM student_history)
    FROM test_sessions
    UNION ALL
    SELECT 'test_sessions', 'test_id', test_id,
        test_id IN (SELECT id FROM tests)
    FROM test_sessions
    UNION ALL
    SELECT 'questions', 'test_id', test_id,
        test_id IN (SELECT id FROM tests)
    FROM questions
    UNION ALL
    SELECT 'tests', 'teacher_id', teacher_id,
        teacher_id IN (SELECT teacher_id FROM teacher_history)
    FROM tests
), foreign_keys (table_name, column_name) AS (
    VALUES
        ('student_test_submission', 'student_id'),
        ('student_test_submission', 'test_id'),
        ('student_test_submission', 'status_id'),
        ('student_test_answer_details', 'submission_id'),
        ('student_test_answer_details', 'question_id'),
        ('student_test_answer_details', 'session_id'),
        ('test_sessions', 'student_id'),
        ('test_sessions', 'test_id'),
        ('questions', 'test_id'),
        ('tests', 'teacher_id')
)
SELECT
    table_name,
    column_name,
    count(uses.column_name) AS checked_rows,
    checked_rows - count(value) AS null_rows,
    count(value) FILTER (NOT is_known) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT is_known) AS orphan_keys
FROM foreign_keys LEFT JOIN uses USING (table_name, column_name)
GROUP BY table_name, column_name
