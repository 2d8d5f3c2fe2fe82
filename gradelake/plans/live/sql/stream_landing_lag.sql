SELECT
    to_timestamp(floor(epoch(ingestion_timestamp) / 900) * 900) AS window_start,
    topic,
    count(*) AS row_count,
    avg(epoch_us(ingestion_timestamp) - epoch_us(kafka_timestamp)) / 1e6 AS avg_lag_seconds,
    max(epoch_us(ingestion_timestamp) - epoch_us(kafka_timestamp)) / 1e6 AS max_lag_seconds
FROM bronze_changes
GROUP BY ALL
