WITH changes AS (SELECT * FROM {{ question_changes }})
SELECT
    id, test_id, question_text, options, correct_answer, points,
    question_category, difficulty_level,
    id IN (SELECT id FROM changes WHERE recency = 1 AND op = 'd') AS is_deleted
FROM (
    SELECT *, CASE op WHEN 'd' THEN 3 ELSE 1 END AS preference FROM changes
    UNION ALL BY NAME
    SELECT *, 2 AS preference FROM questions
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY preference, recency) = 1
