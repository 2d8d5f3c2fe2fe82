SELECT id AS status_id, status_name
FROM statuses
WHERE regexp_matches(status_name, 'fail|error|^Expired$')
