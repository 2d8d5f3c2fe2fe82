WITH turns AS (
    SELECT id, op, status_id, ts_ms, recency
    FROM {{ attempt_changes }}
    WINDOW log_order AS (PARTITION BY id ORDER BY recency DESC)
    QUALIFY op = 'd'
        OR lag(op, 1, 'd') OVER log_order = 'd'
        OR status_id IS DISTINCT FROM lag(status_id) OVER log_order
)
SELECT
    id AS submission_id,
    (count(*) FILTER (op <> 'd') OVER log_order)::INTEGER AS period_number,
    status_id,
    ts_ms AS valid_from_ms,
    lead(ts_ms) OVER log_order AS valid_to_ms
FROM turns
WINDOW log_order AS (PARTITION BY id ORDER BY recency DESC)
QUALIFY op <> 'd'
