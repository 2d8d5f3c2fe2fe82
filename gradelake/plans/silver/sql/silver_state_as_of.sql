WITH decided AS (
    SELECT *
    FROM {{ answer_changes }}
    WHERE ts_ms <= epoch_ms(TIMESTAMP '2025-03-07 12:00:00')
    QUALIFY recency = min(recency) OVER (PARTITION BY id)
)
SELECT
    id, submission_id, question_id, session_id,
    is_correct, is_revisited, time_taken_seconds, submitted_at
FROM (
    SELECT * FROM student_test_answer_details ANTI JOIN decided USING (id)
    UNION ALL BY NAME
    SELECT * FROM decided WHERE op <> 'd'
)
