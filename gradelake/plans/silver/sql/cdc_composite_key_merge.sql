SELECT submission_id, question_id, id AS answer_id, is_correct, submitted_at
FROM (
    SELECT * FROM {{ answer_changes }}
    UNION ALL BY NAME
    SELECT *, 'r' AS op FROM student_test_answer_details
)
WHERE submission_id IS NOT NULL AND question_id IS NOT NULL
QUALIFY op <> 'd' AND row_number() OVER (
    PARTITION BY submission_id, question_id
    ORDER BY ts_ms DESC NULLS LAST, "offset" DESC, partition DESC, id DESC
) = 1
