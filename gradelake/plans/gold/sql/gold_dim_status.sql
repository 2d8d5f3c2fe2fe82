SELECT id AS status_id, status_name FROM statuses
