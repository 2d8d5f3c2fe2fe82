SELECT
    coalesce(later.id, earlier.submission_id) AS submission_id,
    CASE
        WHEN earlier.submission_id IS NULL THEN 'insert'
        WHEN later.id IS NULL THEN 'delete'
        ELSE 'update'
    END AS action,
    later.session_id,
    later.status_id,
    later.total_score
FROM {{ gold_fact_student_test_attempt }} AS earlier
FULL JOIN {{ merged_attempts_with_session }} AS later ON later.id = earlier.submission_id
WHERE later.id IS DISTINCT FROM earlier.submission_id
    OR later.student_id IS DISTINCT FROM earlier.student_id
    OR later.test_id IS DISTINCT FROM earlier.test_id
    OR later.session_id IS DISTINCT FROM earlier.session_id
    OR later.status_id IS DISTINCT FROM earlier.status_id
    OR later.start_time IS DISTINCT FROM earlier.test_start_timestamp
    OR later.submission_time IS DISTINCT FROM earlier.test_submission_timestamp
    OR later.is_completed IS DISTINCT FROM earlier.is_test_completed
    OR later.is_submitted IS DISTINCT FROM earlier.is_test_submitted
    OR later.total_score IS DISTINCT FROM earlier.total_score
