WITH changes AS (
    SELECT *
    FROM {{ classified_messages }}
    WHERE topic = 'cdc.app.students' AND coalesce(reason, 'missing_key') = 'missing_key'
), steps AS (
    SELECT ts_ms, "offset", partition, false AS stays, value -> '$.before' AS image
    FROM changes
    WHERE op IN ('d', 'u')
    UNION ALL
    SELECT ts_ms, "offset", partition, true, image FROM changes WHERE op <> 'd'
), decided AS (
    SELECT
        image ->> 'email' AS email,
        CASE WHEN json_type(image, 'student_name') = 'VARCHAR'
            THEN image ->> 'student_name' END AS student_name,
        CASE WHEN (image ->> 'enrollment_date') ~ '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)'
            THEN try_cast(image ->> 'enrollment_date' AS TIMESTAMPTZ) END AS enrollment_date,
        stays
    FROM steps
    WHERE json_type(image, 'email') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY email ORDER BY ts_ms DESC, "offset" DESC, partition DESC, stays DESC
    ) = 1
), listed AS (
    SELECT email, student_name, enrollment_date, true AS stays
    FROM student_history
    WHERE is_current AND email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY start_date DESC, student_id DESC) = 1
)
SELECT email, student_name, (enrollment_date AT TIME ZONE 'UTC')::DATE AS enrolled_on
FROM (SELECT * FROM listed ANTI JOIN decided USING (email) UNION ALL SELECT * FROM decided)
WHERE stays
