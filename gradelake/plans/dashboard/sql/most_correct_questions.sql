SELECT
    question_id,
    question_text,
    answers AS total_answers_for_question,
    right_answers AS total_correct_answers,
    100 * right_answers / answers AS percentage_correct
FROM {{ question_totals }}
ORDER BY percentage_correct DESC NULLS LAST, question_id
LIMIT 10
