"""Transformations that derive each gold table from the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.functions.times import MINUTE, date_id, utc_date, whole_seconds_between
from gradelake.operators.as_of import join_as_of
from gradelake.operators.history import get_current_versions, surrogate_id
from gradelake.operators.joins import join_lookup
from gradelake.schemas import PROCESSED_AT, Dimension

# Silver columns that join an attempt to the session that opened it.
ATTEMPT_SESSION_JOIN_KEYS = ("start_time", "student_id", "test_id")


def dim_test(exams: DataFrame) -> DataFrame:
    return exams.withColumnsRenamed(
        {
            "id": "test_id",
            "created_at": "test_created_at",
            "updated_at": "test_updated_at",
        }
    )


def dim_question(questions: DataFrame) -> DataFrame:
    return questions.withColumnRenamed("id", "question_id").drop(PROCESSED_AT)


def dim_status(statuses: DataFrame) -> DataFrame:
    return statuses.selectExpr("id AS status_id", "status_name")


def dim_session_context(sessions: DataFrame) -> DataFrame:
    cols_to_prefix = ("id", "start_time", "end_time", "ttl_minutes")
    return sessions.drop(PROCESSED_AT).withColumnsRenamed(
        {name: f"session_{name}" for name in cols_to_prefix}
    )


def build_current_dimension(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the key and tracked columns of each entity's current version."""
    columns = [dimension.key, *dimension.tracked]
    versions = history.select(*columns, "start_date", "is_current")
    return get_current_versions(versions, dimension.key).select(*columns)


def build_versioned_dimension(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return every SCD2 version with the surrogate key that fact tables reference."""
    return history.withColumn("surrogate_id", surrogate_id(dimension.key))


def dim_date(attempts: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest attempt start or submission."""
    timestamp_cols = ("start_time", "submission_time")
    date_range = attempts.agg(
        utc_date(F.min(F.least(*timestamp_cols))).alias("first"),
        utc_date(F.max(F.greatest(*timestamp_cols))).alias("last"),
    )
    dates = date_range.select(F.explode(F.sequence("first", "last")).alias("full_date"))
    return dates.select(
        date_id("full_date").alias("date_id"),
        "full_date",
        (F.weekday("full_date") + 1).alias("day_of_week"),
        F.month("full_date").alias("month"),
        F.year("full_date").alias("year"),
    )


def build_attempt_measures(attempts: DataFrame) -> DataFrame:
    """Build the attempt fact without ``session_id``, for reports that do not need that join."""
    duration_seconds = whole_seconds_between("start_time", "submission_time")
    derived_cols = {
        "test_duration_seconds": duration_seconds,
        "test_duration_minutes": duration_seconds / MINUTE,
        "date_id": date_id(utc_date("start_time")),
    }
    return attempts.withColumns(derived_cols).withColumnsRenamed(
        {
            "id": "submission_id",
            "start_time": "test_start_timestamp",
            "submission_time": "test_submission_timestamp",
            "is_completed": "is_test_completed",
            "is_submitted": "is_test_submitted",
            PROCESSED_AT: "data_processed_at",
        }
    )


def fact_attempt(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join attempts to their opening session, using the lowest id if several sessions match."""
    opening_sessions = sessions.groupBy(*ATTEMPT_SESSION_JOIN_KEYS).agg(
        F.min("id").alias("session_id")
    )
    return build_attempt_measures(
        join_lookup(
            attempts,
            opening_sessions,
            ATTEMPT_SESSION_JOIN_KEYS,
            "left",
            spread_by=["id"],
        )
    )


def fact_versioned_attempt(
    attempts: DataFrame,
    exams: DataFrame,
    student_history: DataFrame,
    teacher_history: DataFrame,
) -> DataFrame:
    """Build the attempt fact with student and teacher surrogate keys as of each attempt's start."""
    exam_teachers = exams.selectExpr("id AS test_id", "teacher_id")
    result = attempts_with_teacher = join_lookup(
        attempts, exam_teachers, ["test_id"], "left", spread_by=["id"]
    )
    for role, history in (("student", student_history), ("teacher", teacher_history)):
        key = f"{role}_id"
        surrogate_key = f"{role}_surrogate_id"
        versions = history.select(
            key, "start_date", "end_date", surrogate_id(key).alias(surrogate_key)
        )
        as_of_versions = join_as_of(
            attempts_with_teacher.select("id", key, "start_time"),
            versions,
            key,
            "id",
            "start_time",
        )
        result = result.join(as_of_versions.select("id", surrogate_key), "id")
    return build_attempt_measures(result)


def build_answer_measures(answers: DataFrame) -> DataFrame:
    """Build the answer fact without student and exam, for reports that do not need that join."""
    answers_with_date = answers.drop(PROCESSED_AT).withColumn(
        "date_id", date_id(utc_date("submitted_at"))
    )
    return answers_with_date.withColumnsRenamed(
        {
            "id": "answer_id",
            "time_taken_seconds": "time_taken_for_question_seconds",
            "submitted_at": "question_submission_timestamp",
        }
    )


def fact_answer(answers: DataFrame, attempts: DataFrame) -> DataFrame:
    """Enrich answers with their attempt's student and exam, or nulls if no attempt matches."""
    attempt_lookup = attempts.selectExpr("id AS submission_id", "student_id", "test_id")
    enriched_answers = join_lookup(
        answers, attempt_lookup, ["submission_id"], "left", spread_by=["id"]
    )
    return build_answer_measures(enriched_answers)


def fact_session(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        F.col("id").alias("session_id"),
        "student_id",
        "test_id",
        date_id(utc_date("start_time")).alias("date_id"),
        whole_seconds_between("start_time", "end_time").alias(
            "session_duration_seconds"
        ),
    )


def count_daily_completions(attempts: DataFrame) -> DataFrame:
    completion_date = utc_date("submission_time").alias("completion_date")
    return (
        attempts.filter("is_completed")
        .groupBy(completion_date)
        .agg(F.count("*").alias("completed_tests"))
    )
