SELECT
    question_id,
    question_text,
    revisits AS total_revisits_count
FROM {{ question_totals }}
ORDER BY revisits DESC NULLS LAST, question_id
LIMIT 10
