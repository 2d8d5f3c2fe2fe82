SELECT * FROM {{ merged_attempts }}
