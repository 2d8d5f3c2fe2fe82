SELECT
    submission_id,
    test_id,
    student_id,
    max(step)::BIGINT AS furthest_page,
    furthest_page - count(DISTINCT question_id) AS missing_answers
FROM {{ gold_fact_question_answer }} JOIN {{ question_steps }} USING (test_id, question_id)
GROUP BY submission_id, test_id, student_id
HAVING missing_answers > 0
