SELECT
    question_id,
    question_text,
    count(*) AS answers,
    avg(time_taken_seconds) AS mean_seconds,
    count(*) FILTER (is_correct) AS right_answers,
    count(*) FILTER (NOT is_correct) AS wrong_answers,
    count(*) FILTER (is_revisited) AS revisits
FROM student_test_answer_details JOIN questions ON questions.id = question_id
GROUP BY ALL
