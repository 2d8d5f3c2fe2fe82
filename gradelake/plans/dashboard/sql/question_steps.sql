-- Each exam's questions in order, with the answers and students from attempts at that exam.
SELECT
    q.test_id,
    q.id AS question_id,
    q.question_text,
    (row_number() OVER (PARTITION BY q.test_id ORDER BY q.id))::INTEGER AS step,
    count(a.answer_id) AS answers,
    count(DISTINCT a.student_id) AS students
FROM questions AS q
LEFT JOIN {{ gold_fact_question_answer }} AS a ON a.question_id = q.id AND a.test_id = q.test_id
GROUP BY q.test_id, q.id, q.question_text
