SELECT *
FROM {{ student_changes }}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC, recency) = 1
