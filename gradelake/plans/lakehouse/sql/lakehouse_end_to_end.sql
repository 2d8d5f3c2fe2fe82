-- Within this statement, bronze_changes is the archive followed by the newly landed messages.
WITH both_logs AS (
    SELECT * FROM bronze_changes
    UNION ALL
    SELECT *, 'infinity'::TIMESTAMPTZ FROM {{ broker_messages }}
)
SELECT
    status_name,
    count(*) AS tests_started,
    count(*) FILTER (is_completed) AS tests_completed,
    count(*) FILTER (NOT is_completed) AS tests_not_completed,
    count(session_id) AS tests_with_session
FROM (
    WITH bronze_changes AS (SELECT * FROM both_logs)
    SELECT * FROM {{ merged_attempts_with_session }}
) AS attempts
LEFT JOIN statuses ON statuses.id = attempts.status_id
GROUP BY ALL
