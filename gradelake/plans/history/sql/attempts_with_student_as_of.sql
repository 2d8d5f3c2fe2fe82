SELECT
    a.id AS submission_id,
    a.student_id,
    a.start_time,
    h.start_date AS version_start_date,
    h.student_name,
    h.email
FROM student_test_submission AS a
LEFT JOIN student_history AS h
    ON h.student_id = a.student_id
    AND h.start_date <= a.start_time
    AND coalesce(h.end_date, 'infinity') > a.start_time
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY h.start_date DESC) = 1
