"""Reports per exam, teacher and question, from the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import percentage
from gradelake.functions.times import utc_date, whole_seconds_between
from gradelake.operators.frames import last_per_key
from gradelake.operators.joins import join_lookup
from gradelake.operators.median import exact_median
from gradelake.operators.running import group_sum, with_window_aggregates

_STUDENT_EXAM_KEYS = ["student_id", "test_id"]
# Rollup level names, indexed by Spark's grouping id over teacher and day.
_ROLLUP_LEVELS = ["teacher_day", "teacher", "day", "total"]
_PERCENTILES = (50, 90, 99)
# The relative rank error of the approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def compute_duration_stats(attempts: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum time from start to submission per exam."""
    duration_seconds = whole_seconds_between("start_time", "submission_time")
    return attempts.groupBy("test_id").agg(
        F.count("*").alias("attempts"),
        F.count(duration_seconds).alias("timed_attempts"),
        F.avg(duration_seconds).alias("avg_duration_seconds"),
        F.min(duration_seconds).alias("min_duration_seconds"),
        F.max(duration_seconds).alias("max_duration_seconds"),
    )


def sessions_used(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count all sessions per exam for the students who completed it."""
    completing_students = (
        attempts.filter("is_completed").select(*_STUDENT_EXAM_KEYS).dropna().distinct()
    )
    session_count = F.zeroifnull(F.sum("count"))
    return (
        completing_students.join(
            sessions.groupBy(*_STUDENT_EXAM_KEYS).count(), _STUDENT_EXAM_KEYS, "left"
        )
        .groupBy("test_id")
        .agg(
            F.count("*").alias("completing_students"),
            session_count.alias("sessions_used"),
            (session_count / F.count("*")).alias("avg_sessions_per_student"),
        )
    )


def compute_drop_off_pages(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count the students who never completed each exam by the last page of their latest session."""
    dropped_off = (
        attempts.dropna(subset=_STUDENT_EXAM_KEYS)
        .groupBy(*_STUDENT_EXAM_KEYS)
        .agg(F.bool_or("is_completed").alias("ever_completed"))
        .filter("NOT ever_completed")
    )
    session_pages = sessions.selectExpr(
        *_STUDENT_EXAM_KEYS, "start_time", "id", "last_active_page AS stop_page"
    )
    page_counts = (
        dropped_off.join(
            last_per_key(session_pages, _STUDENT_EXAM_KEYS, ["start_time", "id"]),
            _STUDENT_EXAM_KEYS,
            "left",
        )
        .groupBy("test_id", "stop_page")
        .agg(F.count("*").alias("students"))
    )
    with_totals = with_window_aggregates(
        page_counts, ["test_id"], ["stop_page"], total=group_sum("students")
    )
    drop_off_pct = percentage("students", "total").alias("percentage_of_stopped")
    return with_totals.select(*page_counts.columns, drop_off_pct)


def build_scorecard(
    exams: DataFrame, attempts: DataFrame, sessions: DataFrame, answers: DataFrame
) -> DataFrame:
    """Build one row per exam, pre-aggregating each input to that grain to avoid join fan-out."""
    attempt_stats = attempts.groupBy("test_id").agg(
        F.count("*").alias("attempts"),
        F.count_distinct("student_id").alias("students"),
        F.count_if("is_completed").alias("completed"),
    )
    completed_attempts = attempts.filter("is_completed")
    median_scores = exact_median(
        completed_attempts, ["test_id"], "total_score", "median_score"
    )
    session_counts = sessions.groupBy("test_id").agg(F.count("*").alias("sessions"))
    answer_stats = (
        answers.groupBy(F.col("submission_id").alias("id"))
        .agg(F.count("*").alias("given"), F.count_if("is_correct").alias("right"))
        .join(attempts, "id")
        .groupBy("test_id")
        .agg(
            F.sum("given").alias("answers"),
            percentage(F.sum("right"), F.sum("given")).alias("percentage_correct"),
        )
    )
    scorecard = exams.selectExpr("id AS test_id", "test_name")
    for metrics in (attempt_stats, median_scores, session_counts, answer_stats):
        scorecard = scorecard.join(metrics, "test_id", "left")
    return scorecard.fillna(
        0, ["attempts", "students", "completed", "sessions", "answers"]
    )


def build_teacher_rollup(attempts: DataFrame, exams: DataFrame) -> DataFrame:
    """Count starts, completions and students by teacher and day; ``level`` labels the subtotals."""
    exam_teachers = exams.selectExpr("id AS test_id", "teacher_id")
    return (
        join_lookup(attempts, exam_teachers, ["test_id"], spread_by=["id"])
        .withColumn("start_day", utc_date("start_time"))
        .cube("teacher_id", "start_day")
        .agg(
            F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id()).alias("level"),
            F.count("*").alias("started"),
            F.count_if("is_completed").alias("completed"),
            F.count_distinct("student_id").alias("students"),
        )
        .select("level", "teacher_id", "start_day", "started", "completed", "students")
    )


def revisit_outcomes(answers: DataFrame) -> DataFrame:
    """Compare the first and last answers per question, for attempts that answered it repeatedly."""
    group_keys = ["submission_id", "question_id"]
    answer = F.struct("submitted_at", "id", "is_correct")
    return (
        answers.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("given"),
            F.min(answer)["is_correct"].alias("was_right"),
            F.max(answer)["is_correct"].alias("is_right"),
        )
        .filter("given > 1")
        .groupBy("question_id")
        .agg(
            F.expr("count(*) AS reanswered"),
            F.expr("count_if(NOT was_right AND is_right) AS wrong_to_right"),
            F.expr("count_if(was_right AND NOT is_right) AS right_to_wrong"),
            F.expr("count_if(was_right = is_right) AS unchanged"),
            F.expr("count_if(was_right IS NULL OR is_right IS NULL) AS ungraded"),
        )
    )


def estimate_time_percentiles(answers: DataFrame) -> DataFrame:
    """Estimate the median and tail answer times per question using mergeable sketches."""
    quantiles = [p / 100 for p in _PERCENTILES]
    estimates = F.percentile_approx(
        "time_taken_seconds", quantiles, _PERCENTILE_ACCURACY
    )
    return (
        answers.dropna(subset=["question_id", "time_taken_seconds"])
        .groupBy("question_id")
        .agg(
            F.count("*").alias("timed_answers"),
            *[estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(_PERCENTILES)],
        )
    )
