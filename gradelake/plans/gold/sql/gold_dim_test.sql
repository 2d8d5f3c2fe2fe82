SELECT * RENAME (id AS test_id, created_at AS test_created_at, updated_at AS test_updated_at)
FROM tests
