SELECT exam.id AS test_id, exam.test_name, sittings.*, logins.*, marks.*
FROM tests AS exam,
LATERAL (
    SELECT
        count(*) AS attempts,
        count(DISTINCT student_id) AS students,
        count(*) FILTER (is_completed) AS completed,
        median(total_score::DOUBLE) FILTER (is_completed) AS median_score
    FROM student_test_submission
    WHERE test_id = exam.id
) AS sittings,
LATERAL (SELECT count(*) AS sessions FROM test_sessions WHERE test_id = exam.id) AS logins,
LATERAL (
    SELECT
        count(*) AS answers,
        100 * count(*) FILTER (is_correct) / nullif(count(*), 0) AS percentage_correct
    FROM {{ gold_fact_question_answer }}
    WHERE test_id = exam.id
) AS marks
