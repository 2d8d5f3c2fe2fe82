-- Every step proposes a version. A version ends at the first later step that deletes the student
-- or differs from it, and a proposal is dropped if an earlier version lasts through it.
WITH steps AS (
    SELECT *, ingestion_timestamp AS t, to_json((student_name, email, enrollment_date)) AS tracked
    FROM {{ student_changes }} AS c
    WHERE NOT EXISTS (
        SELECT 1 FROM student_history
        WHERE student_id = c.id AND start_date >= c.ingestion_timestamp
    )
    QUALIFY row_number() OVER (
        PARTITION BY id, floor(epoch(t) / 3600) ORDER BY t DESC, recency
    ) = 1
), candidates AS (
    SELECT * EXCLUDE (silver_processed_at), false AS is_proposal FROM student_history
    UNION ALL
    SELECT id, student_name, email, enrollment_date, created_at, updated_at, t, NULL, true, true
    FROM steps
    WHERE op <> 'd'
), ended AS (
    SELECT
        *,
        (
            SELECT min(s.t)
            FROM steps AS s
            WHERE v.is_current AND s.id = v.student_id AND s.t > v.start_date AND (
                s.op = 'd' OR s.tracked <> to_json((v.student_name, v.email, v.enrollment_date))
            )
        ) AS closed_at
    FROM candidates AS v
)
SELECT * EXCLUDE (is_proposal, closed_at) REPLACE (
    coalesce(closed_at, end_date) AS end_date, is_current AND closed_at IS NULL AS is_current
)
FROM ended AS v
WHERE NOT is_proposal OR NOT EXISTS (
    SELECT 1
    FROM ended AS earlier
    WHERE earlier.student_id = v.student_id
        AND earlier.is_current
        AND earlier.start_date < v.start_date
        AND coalesce(earlier.closed_at > v.start_date, true)
)
