SELECT
    'repeated_answer' AS rule,
    'student_test_answer_details' AS table_name,
    count(*) AS checked_rows,
    count(*) FILTER (id > first_id) AS violations
FROM student_test_answer_details
LEFT JOIN (
    SELECT submission_id, question_id, submitted_at, min(id) AS first_id
    FROM student_test_answer_details
    GROUP BY ALL
) USING (submission_id, question_id, submitted_at)
UNION ALL
SELECT 'missing_owner', 'student_test_submission', count(*),
    count(*) FILTER (student_id IS NULL OR test_id IS NULL)
FROM student_test_submission
UNION ALL
SELECT 'submitted_before_start', 'student_test_submission', count(*),
    count(*) FILTER (submission_time < start_time)
FROM student_test_submission
UNION ALL
SELECT 'completed_not_submitted', 'student_test_submission', count(*),
    count(*) FILTER (is_completed > is_submitted)
FROM student_test_submission
UNION ALL
SELECT 'negative_score', 'student_test_submission', count(*),
    count(*) FILTER (total_score < 0)
FROM student_test_submission
UNION ALL
SELECT 'missing_answer_time', 'student_test_answer_details', count(*),
    count(*) FILTER (submitted_at IS NULL)
FROM student_test_answer_details
UNION ALL
SELECT 'negative_time_taken', 'student_test_answer_details', count(*),
    count(*) FILTER (time_taken_seconds < 0)
FROM student_test_answer_details
UNION ALL
SELECT 'ends_before_start', 'test_sessions', count(*),
    count(*) FILTER (end_time < start_time)
FROM test_sessions
UNION ALL
SELECT 'active_but_ended', 'test_sessions', count(*),
    count(*) FILTER (is_active AND end_time IS NOT NULL)
FROM test_sessions
UNION ALL
SELECT 'answer_not_in_options', 'questions', count(*),
    count(*) FILTER (list_contains(options, correct_answer) IS NOT TRUE)
FROM questions
