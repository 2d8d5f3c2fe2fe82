SELECT
    topic,
    partition,
    count(*) AS row_count,
    count(*) - count(value) AS null_values,
    min("offset") AS min_offset,
    max("offset") AS max_offset
FROM topic_records
GROUP BY ALL
