"""Data quality rules and foreign keys for the silver tables."""

from __future__ import annotations

from gradelake.operators.quality import ForeignKey, TableRules
from gradelake.schemas import (
    ANSWERS,
    ATTEMPTS,
    EXAMS,
    QUESTIONS,
    SESSIONS,
    STATUSES,
    STUDENT_HISTORY,
    TEACHER_HISTORY,
)

SILVER_RULES = (
    TableRules(
        ATTEMPTS.name,
        conditions={
            "missing_owner": "student_id IS NULL OR test_id IS NULL",
            "submitted_before_start": "submission_time < start_time",
            "completed_not_submitted": "is_completed AND NOT is_submitted",
            "negative_score": "total_score < 0",
        },
    ),
    TableRules(
        ANSWERS.name,
        conditions={
            "missing_answer_time": "submitted_at IS NULL",
            "negative_time_taken": "time_taken_seconds < 0",
        },
        unique={"repeated_answer": ("submission_id", "question_id", "submitted_at")},
    ),
    TableRules(
        SESSIONS.name,
        conditions={
            "ends_before_start": "end_time < start_time",
            "active_but_ended": "is_active AND end_time IS NOT NULL",
        },
    ),
    TableRules(
        QUESTIONS.name,
        conditions={
            "answer_not_in_options": "array_contains(options, correct_answer) IS NOT TRUE"
        },
    ),
)
# Row-level rules, which can also validate a change before it is merged into silver.
CONDITIONS_BY_TABLE = {rules.table: rules.conditions for rules in SILVER_RULES}

SILVER_FOREIGN_KEYS = (
    ForeignKey(ATTEMPTS.name, "student_id", STUDENT_HISTORY.name, STUDENT_HISTORY.key),
    ForeignKey(ATTEMPTS.name, "test_id", EXAMS.name),
    ForeignKey(ATTEMPTS.name, "status_id", STATUSES.name),
    ForeignKey(ANSWERS.name, "submission_id", ATTEMPTS.name),
    ForeignKey(ANSWERS.name, "question_id", QUESTIONS.name),
    ForeignKey(ANSWERS.name, "session_id", SESSIONS.name),
    ForeignKey(SESSIONS.name, "student_id", STUDENT_HISTORY.name, STUDENT_HISTORY.key),
    ForeignKey(SESSIONS.name, "test_id", EXAMS.name),
    ForeignKey(QUESTIONS.name, "test_id", EXAMS.name),
    ForeignKey(EXAMS.name, "teacher_id", TEACHER_HISTORY.name, TEACHER_HISTORY.key),
)
