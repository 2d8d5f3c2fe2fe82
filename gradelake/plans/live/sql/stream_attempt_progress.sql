SELECT
    submission_id,
    count(*) AS answers,
    count(DISTINCT question_id) AS questions_answered,
    last(question_id ORDER BY submitted_at NULLS FIRST, id) AS last_question_id,
    max(submitted_at) AS last_answer_at
FROM {{ answer_changes }}
WHERE recency = 1 AND op <> 'd' AND submission_id IS NOT NULL
GROUP BY ALL
