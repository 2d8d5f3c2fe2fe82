SELECT question_id, count(*) AS students, count(*) FILTER (is_correct) AS correct_students
FROM {{ first_responses }}
GROUP BY ALL
