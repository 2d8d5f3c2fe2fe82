SELECT * EXCLUDE (reason) FROM {{ classified_messages }} WHERE reason IS NULL
