SELECT
    to_timestamp(floor(epoch(submitted_at) / 300) * 300) AS window_start,
    count(DISTINCT id) AS answers,
    count(DISTINCT id) FILTER (is_correct) AS correct_answers,
    count(DISTINCT submission_id) AS attempts
FROM {{ answer_changes }}
WHERE op = 'c' AND submitted_at IS NOT NULL
GROUP BY ALL
