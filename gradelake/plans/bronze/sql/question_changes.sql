-- The valid changes of questions, with typed fields. The one with recency 1 decides its id.
SELECT
    * EXCLUDE (image, value),
    row_number() OVER (
        PARTITION BY id ORDER BY ts_ms DESC, "offset" DESC, partition DESC, ingestion_timestamp DESC
    ) AS recency,
    CASE WHEN json_type(image, 'test_id') LIKE '%BIGINT'
        THEN try_cast(image ->> 'test_id' AS BIGINT) END AS test_id,
    CASE WHEN json_type(image, 'question_text') = 'VARCHAR'
        THEN image ->> 'question_text' END AS question_text,
    CASE WHEN json_type(image, 'options') = 'ARRAY'
        THEN [
            CASE WHEN json_type(item) = 'VARCHAR' THEN item ->> '$' END
            FOR item IN json_extract(image, '$.options[*]')
        ] END AS options,
    CASE WHEN json_type(image, 'correct_answer') = 'VARCHAR'
        THEN image ->> 'correct_answer' END AS correct_answer,
    CASE WHEN json_type(image, 'points') LIKE '%BIGINT'
        THEN try_cast(image ->> 'points' AS INTEGER) END AS points,
    CASE WHEN json_type(image, 'question_category') = 'VARCHAR'
        THEN image ->> 'question_category' END AS question_category,
    CASE WHEN json_type(image, 'difficulty_level') = 'VARCHAR'
        THEN image ->> 'difficulty_level' END AS difficulty_level
FROM {{ valid_changes }}
WHERE topic = 'cdc.app.questions'
