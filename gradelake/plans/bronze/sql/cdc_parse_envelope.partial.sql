SELECT
    topic,
    partition,
    "offset",
    CASE WHEN json_type(m, '$.op') = 'VARCHAR' THEN m ->> '$.op' END AS op,
    CASE WHEN json_type(m, '$.ts_ms') LIKE '%BIGINT'
        THEN try_cast(m ->> '$.ts_ms' AS BIGINT) END AS ts_ms,
    CASE WHEN json_type(m, '$.source.db') = 'VARCHAR' THEN m ->> '$.source.db' END AS source_db,
    CASE WHEN json_type(m, '$.source.table') = 'VARCHAR'
        THEN m ->> '$.source.table' END AS source_table,
    json_type(m, '$.before') IS NOT DISTINCT FROM 'OBJECT' AS has_before,
    json_type(m, '$.after') IS NOT DISTINCT FROM 'OBJECT' AS has_after
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS m FROM bronze_changes)
