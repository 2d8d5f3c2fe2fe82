WITH compared AS (
    SELECT
        topic,
        id,
        max(ts_ms) OVER (
            PARTITION BY topic, id ORDER BY epoch_us(ingestion_timestamp)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) - ts_ms AS behind
    FROM {{ valid_changes }}
)
SELECT
    topic,
    count(*) AS changes,
    count(*) FILTER (behind > 0) AS stale_changes,
    count(DISTINCT id) FILTER (behind > 0) AS stale_ids,
    max(behind) FILTER (behind > 0) AS max_lateness_ms
FROM compared
GROUP BY ALL
