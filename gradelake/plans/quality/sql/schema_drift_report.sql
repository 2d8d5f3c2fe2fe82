WITH members AS (
    SELECT topic, ts_ms, unnest(map_entries(image::MAP(VARCHAR, JSON))) AS member
    FROM {{ valid_changes }}
    WHERE op <> 'd'
)
SELECT
    topic,
    member.key AS field_name,
    CASE json_type(member.value)
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'decimal'
        WHEN 'VARCHAR' THEN 'string'
        ELSE coalesce(lower(json_type(member.value)), 'null')
    END AS json_type,
    count(*) AS messages,
    min(ts_ms) AS first_ts_ms,
    max(ts_ms) AS last_ts_ms
FROM members
GROUP BY ALL
