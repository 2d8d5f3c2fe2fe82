SELECT
    *,
    value IS NOT NULL AND row_number() OVER (
        PARTITION BY topic, value ORDER BY kafka_timestamp, "offset", partition
    ) > 1 AS is_resend
FROM (SELECT *, count(*) AS copies FROM bronze_changes GROUP BY ALL)
