WITH decided AS (SELECT * FROM {{ attempt_changes }} WHERE recency = 1)
SELECT
    id, student_id, test_id, status_id, start_time, submission_time,
    is_completed, is_submitted, total_score
FROM (
    SELECT * FROM student_test_submission ANTI JOIN decided USING (id)
    UNION ALL BY NAME
    SELECT * FROM decided WHERE op <> 'd'
)
