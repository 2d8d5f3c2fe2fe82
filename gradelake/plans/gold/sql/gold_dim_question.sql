SELECT * EXCLUDE (silver_processed_at) RENAME (id AS question_id) FROM questions
