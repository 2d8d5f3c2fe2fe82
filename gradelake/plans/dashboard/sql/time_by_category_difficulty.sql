SELECT
    question_category, difficulty_level, avg(time_taken_seconds) AS avg_time_per_category_difficulty
FROM student_test_answer_details JOIN questions ON questions.id = question_id
GROUP BY ALL
