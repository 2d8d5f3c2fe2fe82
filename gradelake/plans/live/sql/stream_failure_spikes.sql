WITH failures AS (
    SELECT id, status_name, floor(ts_ms / 900000) - unnest([0, 1, 2, 3]) AS quarter
    FROM {{ attempt_changes }} JOIN {{ failure_statuses }} USING (status_id)
    WHERE op IN ('c', 'u') AND is_submitted
)
SELECT
    to_timestamp(quarter * 900) AS window_start, status_name, count(DISTINCT id) AS failed_attempts
FROM failures
GROUP BY ALL
