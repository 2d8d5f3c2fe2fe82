SELECT
    decode(key) AS key,
    decode(value) AS value,
    topic,
    partition,
    "offset",
    "timestamp" AS kafka_timestamp
FROM topic_records
