"""Reports on login sessions. ``sessions`` is the session dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.times import whole_seconds_between
from gradelake.operators.joins import join_lookup


def _session_duration_seconds() -> Column:
    return whole_seconds_between("session_start_time", "session_end_time")


def details(sessions: DataFrame, answers: DataFrame, exams: DataFrame) -> DataFrame:
    """Return each session's exam, actual duration and distinct questions answered, newest first."""
    question_counts = answers.groupBy("session_id").agg(
        F.count_distinct("question_id").alias("answered")
    )
    exam_names = exams.select("test_id", "test_name")
    return (
        join_lookup(sessions, exam_names, ["test_id"], "left", spread_by=["session_id"])
        .join(question_counts, "session_id", "left")
        .select(
            "session_id",
            "student_id",
            "test_id",
            "test_name",
            "session_start_time",
            "session_end_time",
            "session_ttl_minutes",
            _session_duration_seconds().alias("actual_session_duration_seconds"),
            "last_active_page",
            "is_active",
            F.zeroifnull("answered").alias("questions_answered_in_session"),
        )
        .orderBy(F.desc("session_start_time"), "session_id")
    )


def summary(sessions: DataFrame) -> DataFrame:
    """Aggregate all sessions into one row. Open sessions count in totals but not mean duration."""
    sessions_per_student = F.try_divide(F.count("*"), F.count_distinct("student_id"))
    return sessions.agg(
        F.avg(_session_duration_seconds()).alias("avg_session_duration_seconds"),
        F.count("*").alias("total_sessions"),
        F.count_distinct("test_id").alias("total_tests_engaged"),
        sessions_per_student.alias("avg_sessions_per_student_overall"),
    )
