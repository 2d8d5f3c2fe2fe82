WITH stored AS (
    SELECT 'student_test_submission' AS table_name, id FROM student_test_submission
    UNION ALL SELECT 'student_test_answer_details', id FROM student_test_answer_details
    UNION ALL SELECT 'test_sessions', id FROM test_sessions
    UNION ALL SELECT 'tests', id FROM tests
    UNION ALL SELECT 'questions', id FROM questions
), decided AS (
    SELECT substr(topic, 9) AS table_name, id, op
    FROM {{ valid_changes }}
    WHERE starts_with(topic, 'cdc.app.')
    QUALIFY row_number() OVER (
        PARTITION BY topic, id ORDER BY ts_ms DESC, "offset" DESC, partition DESC
    ) = 1
), outcomes AS (
    SELECT table_name, stored.id IS NOT NULL AS was_stored, op
    FROM stored FULL JOIN decided USING (table_name, id)
)
SELECT
    table_name,
    count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (NOT was_stored AND op <> 'd') AS inserted,
    count(*) FILTER (was_stored AND op <> 'd') AS replaced,
    count(*) FILTER (was_stored AND op = 'd') AS deleted,
    rows_before + inserted - deleted AS rows_after
FROM (
    VALUES ('student_test_submission'), ('student_test_answer_details'), ('test_sessions'),
        ('tests'), ('questions')
) AS listed (table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY table_name
