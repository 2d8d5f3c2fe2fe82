WITH declared AS (
    SELECT
        'cdc.app.' || replace(table_name, '_history', 's') AS topic,
        replace(column_name, 'original_', '') AS field_name
    FROM information_schema.columns
)
SELECT
    topic,
    field_name,
    CASE list_sort(list_distinct(list(nullif(json_type, 'null'))))
        WHEN ['integer'] THEN 'bigint'
        WHEN ['decimal'] THEN 'double'
        WHEN ['decimal', 'integer'] THEN 'double'
        WHEN ['boolean'] THEN 'boolean'
        ELSE 'string'
    END AS data_type,
    min(first_ts_ms) AS first_ts_ms
FROM {{ schema_drift_report }} ANTI JOIN declared USING (topic, field_name)
WHERE field_name <> 'id'
GROUP BY topic, field_name
