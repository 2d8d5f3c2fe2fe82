WITH messages AS (
    SELECT * FROM {{ classified_messages }}
), recovered AS (
    -- Here bronze_changes is the payloads of the rejected messages.
    WITH bronze_changes AS (
        SELECT
            topic,
            partition,
            "offset",
            (CASE WHEN reason <> 'malformed' THEN value END -> '$.payload')::VARCHAR AS value
        FROM messages
    )
    SELECT *, true AS is_recovered FROM {{ valid_changes }}
)
SELECT
    topic, partition, "offset", op, ts_ms, id,
    row_number() OVER (
        PARTITION BY topic, id ORDER BY ts_ms DESC, "offset" DESC, partition DESC
    ) = 1 AS is_latest
FROM (SELECT * FROM recovered UNION ALL BY NAME SELECT * FROM messages WHERE reason IS NULL)
QUALIFY is_recovered
