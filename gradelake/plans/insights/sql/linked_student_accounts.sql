WITH RECURSIVE holders AS (
    SELECT DISTINCT
        student_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM student_history
    WHERE address NOT IN ('', 'unknown@campus.example')
), reached (student_id, other_id) AS (
    SELECT student_id, student_id FROM student_history
    UNION
    SELECT reached.student_id, there.student_id
    FROM reached
    JOIN holders AS here ON here.student_id = reached.other_id
    JOIN holders AS there ON there.address = here.address
)
SELECT student_id, min(other_id) AS person_id, count(*) AS accounts FROM reached GROUP BY ALL
