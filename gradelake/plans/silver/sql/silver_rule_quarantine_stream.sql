WITH checked AS (
    SELECT topic, partition, "offset", id, op, ts_ms, [
        CASE WHEN is_completed > is_submitted THEN 'completed_not_submitted' END,
        CASE WHEN student_id IS NULL OR test_id IS NULL THEN 'missing_owner' END,
        CASE WHEN total_score < 0 THEN 'negative_score' END,
        CASE WHEN submission_time < start_time THEN 'submitted_before_start' END
    ] AS rules
    FROM {{ attempt_changes }}
    UNION ALL
    SELECT topic, partition, "offset", id, op, ts_ms, [
        CASE WHEN submitted_at IS NULL THEN 'missing_answer_time' END,
        CASE WHEN time_taken_seconds < 0 THEN 'negative_time_taken' END
    ]
    FROM {{ answer_changes }}
    UNION ALL
    SELECT topic, partition, "offset", id, op, ts_ms, [
        CASE WHEN is_active AND end_time IS NOT NULL THEN 'active_but_ended' END,
        CASE WHEN end_time < start_time THEN 'ends_before_start' END
    ]
    FROM {{ session_changes }}
    UNION ALL
    SELECT topic, partition, "offset", id, op, ts_ms, [
        CASE WHEN list_contains(options, correct_answer) IS NOT TRUE
            THEN 'answer_not_in_options' END
    ]
    FROM {{ question_changes }}
), judged AS (
    SELECT *, [rule FOR rule IN rules IF rule IS NOT NULL AND op <> 'd'] AS broken_rules
    FROM checked
), deciding AS (
    SELECT topic, id, op <> 'd' AS stays, ts_ms AS deciding_ts_ms
    FROM judged
    WHERE len(broken_rules) = 0
    QUALIFY row_number() OVER (
        PARTITION BY topic, id ORDER BY ts_ms DESC, "offset" DESC, partition DESC
    ) = 1
), stored (topic, id, was_stored) AS (
    SELECT 'cdc.app.student_test_submission', id, true FROM student_test_submission
    UNION ALL
    SELECT 'cdc.app.student_test_answer_details', id, true FROM student_test_answer_details
    UNION ALL
    SELECT 'cdc.app.test_sessions', id, true FROM test_sessions
    UNION ALL
    SELECT 'cdc.app.questions', id, true FROM questions
)
SELECT
    topic, partition, "offset", value, id, broken_rules,
    coalesce(stays, was_stored, false) AS in_silver,
    deciding_ts_ms
FROM judged
JOIN (SELECT DISTINCT * FROM bronze_changes) USING (topic, partition, "offset")
LEFT JOIN deciding USING (topic, id)
LEFT JOIN stored USING (topic, id)
WHERE len(broken_rules) > 0
