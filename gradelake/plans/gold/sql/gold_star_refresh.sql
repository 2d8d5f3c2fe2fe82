SELECT 'dim_test' AS table_name, count(*) AS row_count FROM {{ gold_dim_test }}
UNION ALL SELECT 'dim_student', count(*) FROM {{ gold_dim_student }}
UNION ALL SELECT 'dim_teacher', count(*) FROM {{ gold_dim_teacher }}
UNION ALL SELECT 'dim_question', count(*) FROM {{ gold_dim_question }}
UNION ALL SELECT 'dim_session_context', count(*) FROM {{ gold_dim_session_context }}
UNION ALL SELECT 'dim_status', count(*) FROM {{ gold_dim_status }}
UNION ALL SELECT 'dim_date', count(*) FROM {{ gold_dim_date }}
UNION ALL SELECT 'fact_student_test_attempt', count(*) FROM {{ gold_fact_student_test_attempt }}
UNION ALL SELECT 'fact_question_answer', count(*) FROM {{ gold_fact_question_answer }}
UNION ALL SELECT 'fact_session', count(*) FROM {{ gold_fact_session }}
