SELECT topic, id, op, ts_ms, partition, "offset", ingestion_timestamp
FROM {{ valid_changes }}
QUALIFY row_number() OVER (
    PARTITION BY topic, id
    ORDER BY ingestion_timestamp DESC, op DESC, ts_ms DESC, "offset" DESC, partition DESC
) = 1
