SELECT
    question_id,
    question_text,
    mean_seconds AS average_time_spent_seconds,
    answers AS total_answer_submissions
FROM {{ question_totals }}
ORDER BY mean_seconds DESC NULLS LAST, question_id
LIMIT 10
