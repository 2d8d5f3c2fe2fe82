SELECT
    topic,
    count(*) AS row_count,
    max(kafka_timestamp) AS newest_event,
    max(ingestion_timestamp) AS newest_ingestion,
    avg(epoch_us(ingestion_timestamp) - epoch_us(kafka_timestamp)) / 1e6 AS avg_lag_seconds,
    max(epoch_us(ingestion_timestamp) - epoch_us(kafka_timestamp)) / 1e6 AS max_lag_seconds,
    (epoch_us(TIMESTAMP '2025-03-09 00:05:00') - epoch_us(newest_event)) / 1e6 AS staleness_seconds
FROM bronze_changes
GROUP BY topic
