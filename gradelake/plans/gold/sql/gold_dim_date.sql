WITH days AS (
    SELECT (unnest([start_time, submission_time]) AT TIME ZONE 'UTC')::DATE AS day
    FROM student_test_submission
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS full_date FROM days
)
SELECT
    strftime(full_date, '%Y%m%d')::INTEGER AS date_id,
    full_date,
    isodow(full_date)::INTEGER AS day_of_week,
    month(full_date)::INTEGER AS month,
    year(full_date)::INTEGER AS year
FROM calendar
