SELECT student_id, question_id, arg_min(is_correct, answer_id) AS is_correct
FROM {{ gold_fact_question_answer }}
WHERE student_id IS NOT NULL AND question_id IS NOT NULL AND is_correct IS NOT NULL
GROUP BY ALL
