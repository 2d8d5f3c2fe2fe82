WITH standing AS (
    SELECT DISTINCT ON (submission_id, question_id) submission_id, question_id, is_correct
    FROM student_test_answer_details
    ORDER BY submission_id, question_id, submitted_at DESC NULLS LAST, id DESC
)
SELECT
    attempt.id AS submission_id,
    attempt.test_id,
    total_score,
    coalesce(sum(points) FILTER (is_correct), 0)::BIGINT AS computed_score
FROM student_test_submission AS attempt
LEFT JOIN standing ON standing.submission_id = attempt.id
LEFT JOIN questions ON questions.id = question_id
WHERE is_completed
GROUP BY ALL
HAVING total_score IS DISTINCT FROM computed_score
