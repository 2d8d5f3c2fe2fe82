SELECT topic, partition, "offset", key, value, reason
FROM {{ classified_messages }}
WHERE reason IS NOT NULL
