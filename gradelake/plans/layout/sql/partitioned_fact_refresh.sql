WITH decided AS (SELECT * FROM {{ answer_changes }} WHERE recency = 1)
SELECT
    (submitted_at AT TIME ZONE 'UTC')::DATE AS answer_date,
    count(*) FILTER (was_stored) AS rows_before,
    count(*) FILTER (NOT (was_stored AND is_changed)) AS rows_after,
    bool_or(is_changed) AS touched
FROM (
    SELECT submitted_at, true AS was_stored, id IN (SELECT id FROM decided) AS is_changed
    FROM student_test_answer_details
    UNION ALL
    SELECT submitted_at, false, true FROM decided WHERE op <> 'd'
)
GROUP BY ALL
