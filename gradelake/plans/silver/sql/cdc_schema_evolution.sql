SELECT * FROM {{ merged_sessions }}
