"""Reports on application failures and load, from the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import percentage
from gradelake.functions.exam_rules import STORE_CALL_FAILED, session_expiry
from gradelake.functions.times import (
    MINUTE,
    ceil_epoch_minute,
    period_number,
    seconds_between,
)
from gradelake.operators.frames import last_per_key
from gradelake.operators.intervals import count_active_intervals
from gradelake.operators.joins import HotKeys, join_lookup
from gradelake.operators.running import sum_before, with_window_aggregates


def find_answers_after_expiry(answers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return answers submitted strictly after their session expired."""
    session_expiries = sessions.select(
        F.col("id").alias("session_id"),
        "student_id",
        "test_id",
        session_expiry("start_time", "ttl_minutes").alias("expires_at"),
    )
    return (
        join_lookup(answers, session_expiries, ["session_id"], spread_by=["id"])
        .filter("submitted_at > expires_at")
        .select(
            F.col("id").alias("answer_id"),
            "submission_id",
            "session_id",
            "student_id",
            "test_id",
            "submitted_at",
            "expires_at",
            seconds_between("expires_at", "submitted_at").alias("seconds_late"),
        )
    )


def count_store_failures(attempts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count the attempts with a failed store call, and the affected students, per exam."""
    failed_statuses = statuses.filter(F.col("status_name") == STORE_CALL_FAILED)
    failure_flags = failed_statuses.selectExpr("id AS status_id", "true AS failed")
    failure_count = F.count("failed")
    return (
        join_lookup(attempts, failure_flags, ["status_id"], "left", spread_by=["id"])
        .groupBy("test_id")
        .agg(
            F.count("*").alias("attempts"),
            failure_count.alias("failed_store_calls"),
            F.expr("count(DISTINCT if(failed, student_id, NULL)) AS affected_students"),
            percentage(failure_count, F.count("*")).alias("percentage_failed"),
        )
    )


def find_score_mismatches(
    attempts: DataFrame, answers: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return completed attempts whose stored score differs from the score of their latest answers."""
    graded_answers = answers.select(
        "submission_id", "question_id", "submitted_at", "id", "is_correct"
    )
    latest_answers = last_per_key(
        graded_answers, ["submission_id", "question_id"], ["submitted_at", "id"]
    )
    answer_points = join_lookup(
        latest_answers.filter("is_correct"),
        questions.selectExpr("id AS question_id", "points"),
        ["question_id"],
        spread_by=["submission_id"],
        hot=HotKeys(answers, ["question_id"]),
    )
    scores = answer_points.groupBy("submission_id").agg(
        F.sum("points").alias("computed_score")
    )
    return (
        attempts.filter("is_completed")
        .selectExpr("id AS submission_id", "test_id", "total_score")
        .join(scores, "submission_id", "left")
        .fillna(0, ["computed_score"])
        .filter("NOT total_score <=> computed_score")
    )


def find_skipped_pages(
    attempts: DataFrame, answers: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return attempts that advanced past an exam page with no stored answer.

    A student must answer to advance, so each such page indicates a lost answer.
    """
    exam_questions = questions.selectExpr("id AS question_id", "test_id").dropna()
    pages = with_window_aggregates(
        exam_questions, ["test_id"], ["question_id"], earlier=sum_before(F.lit(1))
    )
    answered_pages = join_lookup(
        answers.select("submission_id", "question_id").distinct(),
        pages,
        ["question_id"],
        spread_by=["submission_id"],
        hot=HotKeys(answers, ["question_id"]),
    )
    progress = answered_pages.groupBy("submission_id", "test_id").agg(
        F.expr("max(earlier) + 1 AS furthest_page"),
        F.expr("max(earlier) + 1 - count(*) AS missing_answers"),
    )
    attempt_lookup = attempts.selectExpr("id AS submission_id", "test_id", "student_id")
    return attempt_lookup.join(
        progress.filter("missing_answers > 0"), ["submission_id", "test_id"]
    )


def compute_concurrency_by_minute(sessions: DataFrame) -> DataFrame:
    """Count active sessions and students at each minute boundary, up to the latest session start.

    A session is active from its start until it ends or expires, whichever is first.
    """
    last_minute = sessions.agg(period_number(F.max("start_time"), MINUTE)).scalar()
    effective_end = F.least("end_time", session_expiry("start_time", "ttl_minutes"))
    intervals = sessions.filter("start_time IS NOT NULL").select(
        "student_id",
        ceil_epoch_minute("start_time").alias("since"),
        F.least(ceil_epoch_minute(effective_end), last_minute + 1).alias("until"),
    )
    return count_active_intervals(intervals, "student_id", "since", "until").select(
        F.timestamp_seconds(F.col("point") * MINUTE).alias("minute_start"),
        F.col("intervals").alias("live_sessions"),
        F.col("owners").alias("live_students"),
    )
