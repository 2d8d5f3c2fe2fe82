SELECT 'question_timeline' AS report_name, count(*) AS row_count FROM {{ question_timeline }}
UNION ALL SELECT 'question_funnel', count(*) FROM {{ question_funnel }}
UNION ALL SELECT 'session_stats', count(*) FROM {{ session_stats }}
UNION ALL SELECT 'session_summary', count(*) FROM {{ session_summary }}
UNION ALL SELECT 'slowest_questions', count(*) FROM {{ slowest_questions }}
UNION ALL SELECT 'most_correct_questions', count(*) FROM {{ most_correct_questions }}
UNION ALL SELECT 'most_wrong_questions', count(*) FROM {{ most_wrong_questions }}
UNION ALL SELECT 'most_revisited_questions', count(*) FROM {{ most_revisited_questions }}
UNION ALL SELECT 'time_by_category_difficulty', count(*) FROM {{ time_by_category_difficulty }}
UNION ALL SELECT 'submission_timeliness', count(*) FROM {{ submission_timeliness }}
UNION ALL SELECT 'sessions_per_completed_test', count(*) FROM {{ sessions_per_completed_test }}
UNION ALL SELECT 'failed_submission_rate', count(*) FROM {{ failed_submission_rate }}
UNION ALL SELECT 'tests_not_completed_by_reason', count(*) FROM {{ tests_not_completed_by_reason }}
UNION ALL SELECT 'tests_completed', count(*) FROM {{ tests_completed }}
UNION ALL SELECT 'tests_started', count(*) FROM {{ tests_started }}
