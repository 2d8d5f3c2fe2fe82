SELECT DISTINCT
    answer.id AS answer_id,
    session_id,
    submitted_at,
    start_time + to_minutes(coalesce(ttl_minutes, 30)) AS expires_at
FROM {{ answer_changes }} AS answer
JOIN {{ session_changes }} AS login ON login.id = answer.session_id
WHERE answer.op = 'c' AND login.op = 'c' AND submitted_at > expires_at
