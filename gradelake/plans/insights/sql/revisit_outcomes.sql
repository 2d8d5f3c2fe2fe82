WITH repeated AS (
    SELECT question_id, list(is_correct ORDER BY submitted_at NULLS FIRST, id) AS marks
    FROM student_test_answer_details
    WHERE submission_id IS NOT NULL AND question_id IS NOT NULL
    GROUP BY submission_id, question_id
    HAVING count(*) > 1
)
SELECT
    question_id,
    count(*) AS reanswered,
    count(*) FILTER (marks[1] < marks[-1]) AS wrong_to_right,
    count(*) FILTER (marks[1] > marks[-1]) AS right_to_wrong,
    count(*) FILTER (marks[1] = marks[-1]) AS unchanged,
    reanswered - wrong_to_right - right_to_wrong - unchanged AS ungraded
FROM repeated
GROUP BY question_id
