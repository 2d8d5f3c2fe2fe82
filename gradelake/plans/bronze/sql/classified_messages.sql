-- Each message but tombstones once, with the reason why it is unusable, if there is one.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS message
    FROM (SELECT DISTINCT * FROM bronze_changes WHERE value IS NOT NULL)
), enveloped AS (
    SELECT
        *,
        message ->> '$.op' AS op,
        CASE WHEN json_type(message, '$.ts_ms') LIKE '%BIGINT'
            THEN try_cast(message ->> '$.ts_ms' AS BIGINT) END AS ts_ms,
        CASE WHEN op = 'd' THEN message -> '$.before' ELSE message -> '$.after' END AS image
    FROM parsed
)
SELECT
    * EXCLUDE (message),
    CASE WHEN json_type(image, '$.id') LIKE '%BIGINT'
        THEN try_cast(image ->> '$.id' AS BIGINT) END AS id,
    CASE
        WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
        WHEN ts_ms IS NULL THEN 'missing_time'
        WHEN json_type(image) IS DISTINCT FROM 'OBJECT' THEN 'missing_image'
        WHEN id IS NULL THEN 'missing_key'
    END AS reason
FROM enveloped
