SELECT
    (submitted_at AT TIME ZONE 'UTC')::DATE AS answer_date,
    count(*) AS row_count,
    min(id) AS min_answer_id,
    max(id) AS max_answer_id
FROM student_test_answer_details
GROUP BY ALL
