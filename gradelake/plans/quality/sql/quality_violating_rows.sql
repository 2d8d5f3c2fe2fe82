WITH checked (table_name, id, rules) AS (
    SELECT 'student_test_submission', id, [
        CASE WHEN student_id IS NULL OR test_id IS NULL THEN 'missing_owner' END,
        CASE WHEN submission_time < start_time THEN 'submitted_before_start' END,
        CASE WHEN is_completed > is_submitted THEN 'completed_not_submitted' END,
        CASE WHEN total_score < 0 THEN 'negative_score' END
    ]
    FROM student_test_submission
    UNION ALL
    SELECT 'student_test_answer_details', id, [
        CASE WHEN submitted_at IS NULL THEN 'missing_answer_time' END,
        CASE WHEN time_taken_seconds < 0 THEN 'negative_time_taken' END,
        CASE WHEN EXISTS (
            SELECT 1
            FROM student_test_answer_details AS twin
            WHERE twin.id < answer.id
                AND twin.submission_id = answer.submission_id
                AND twin.question_id = answer.question_id
                AND twin.submitted_at = answer.submitted_at
        ) THEN 'repeated_answer' END
    ]
    FROM student_test_answer_details AS answer
    UNION ALL
    SELECT 'test_sessions', id, [
        CASE WHEN end_time < start_time THEN 'ends_before_start' END,
        CASE WHEN is_active AND end_time IS NOT NULL THEN 'active_but_ended' END
    ]
    FROM test_sessions
    UNION ALL
    SELECT 'questions', id, [
        CASE WHEN list_contains(options, correct_answer) IS NOT TRUE
            THEN 'answer_not_in_options' END
    ]
    FROM questions
)
SELECT table_name, id, [rule FOR rule IN rules IF rule IS NOT NULL] AS broken_rules
FROM checked
WHERE len(broken_rules) > 0
