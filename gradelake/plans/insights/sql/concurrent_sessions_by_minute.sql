WITH spans AS (
    SELECT
        student_id,
        epoch_us(start_time) AS since,
        least(
            epoch_us(least(end_time, start_time + to_minutes(coalesce(ttl_minutes, 30)))),
            max(epoch_us(start_time)) OVER () + 1
        ) AS until
    FROM test_sessions
), minutes AS (
    SELECT *, unnest(range(since - since % 60000000, until, 60000000)) AS instant FROM spans
)
SELECT
    to_timestamp(instant // 1000000) AS minute_start,
    count(*) AS live_sessions,
    count(DISTINCT student_id) AS live_students
FROM minutes
WHERE instant >= since
GROUP BY ALL
