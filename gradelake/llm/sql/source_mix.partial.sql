WITH RECURSIVE sized AS MATERIALIZED (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS MATERIALIZED (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized
    GROUP BY source
), levels (level) AS (
    -- Each step caps the sources that the last level overfills, and shares the rest out again.
    SELECT 0::DOUBLE
    UNION
    SELECT (
        SELECT sum(source_size * if(level * weight > 3 * source_size, -2, 1))
            / sum(weight) FILTER (level * weight <= 3 * source_size)
        FROM sources
    )
    FROM levels
)
SELECT
    doc_id,
    size,
    source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
