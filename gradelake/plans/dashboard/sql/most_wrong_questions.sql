SELECT
    question_id,
    question_text,
    answers AS total_answers_for_question,
    wrong_answers AS total_incorrect_answers,
    100 * wrong_answers / answers AS percentage_incorrect
FROM {{ question_totals }}
ORDER BY percentage_incorrect DESC NULLS LAST, question_id
LIMIT 10
