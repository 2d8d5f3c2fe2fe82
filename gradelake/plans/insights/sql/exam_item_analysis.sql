WITH standing AS (
    SELECT submission_id, question_id, is_correct
    FROM student_test_answer_details
    QUALIFY row_number() OVER (
        PARTITION BY submission_id, question_id ORDER BY submitted_at DESC NULLS LAST, id DESC
    ) = 1
), marks AS (
    SELECT
        questions.id AS question_id,
        test_id,
        (is_correct IS TRUE)::INTEGER AS mark,
        sum(mark) OVER (PARTITION BY attempt.id) AS total
    FROM student_test_submission AS attempt
    JOIN questions USING (test_id)
    LEFT JOIN standing ON submission_id = attempt.id AND standing.question_id = questions.id
    WHERE is_completed
), items AS (
    SELECT
        question_id,
        test_id,
        count(*) AS attempts,
        avg(mark) AS share_correct,
        CASE WHEN min(mark) < max(mark) AND min(total - mark) < max(total - mark)
            THEN round(corr(mark, total - mark), 6) END AS discrimination,
        var_pop(mark) AS of_mark,
        CASE WHEN min(total) < max(total) THEN var_pop(total) END AS of_total
    FROM marks
    GROUP BY ALL
)
SELECT
    * EXCLUDE (of_mark, of_total),
    round(
        count(*) OVER exam / nullif(count(*) OVER exam - 1, 0)
            * (1 - sum(of_mark) OVER exam / of_total),
        6
    ) AS exam_reliability
FROM items
WINDOW exam AS (PARTITION BY test_id)
