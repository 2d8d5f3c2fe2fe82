"""Reports on attempt outcomes. ``attempts`` is the attempt fact table, whose key is unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import percentage
from gradelake.functions.exam_rules import is_failure
from gradelake.operators.joins import join_lookup


def started(attempts: DataFrame) -> DataFrame:
    return attempts.agg(F.count("*").alias("total_tests_started"))


def completed(attempts: DataFrame) -> DataFrame:
    return attempts.filter("is_test_completed").agg(
        F.count("*").alias("total_tests_completed")
    )


def _count_by_status_name(
    attempts: DataFrame, statuses: DataFrame, count_col: str
) -> DataFrame:
    """Count attempts per status name, pre-aggregating by id so the join gets one row per status."""
    counts_by_id = attempts.groupBy("status_id").count()
    return (
        counts_by_id.join(statuses, "status_id")
        .groupBy("status_name")
        .agg(F.sum("count").alias(count_col))
    )


def not_completed_by_reason(attempts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count attempts explicitly marked incomplete per status name, excluding unknown statuses."""
    incomplete = attempts.filter("NOT is_test_completed")
    return (
        _count_by_status_name(incomplete, statuses, "num_tests_not_completed")
        .withColumnRenamed("status_name", "completion_reason")
        .orderBy(F.desc("num_tests_not_completed"), "completion_reason")
    )


def failure_rate(attempts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count submitted attempts per failure status, with their percentage of all submissions."""
    submitted = attempts.filter("is_test_submitted")
    count_col = "count_of_failed_submissions"
    total = submitted.agg(F.count("*")).scalar()
    return (
        _count_by_status_name(
            submitted, statuses.filter(is_failure("status_name")), count_col
        )
        .withColumn("percentage_of_total_submitted", percentage(count_col, total))
        .orderBy(F.desc(count_col), "status_name")
    )


def timeliness(attempts: DataFrame, exams: DataFrame) -> DataFrame:
    """Count on-time and late submissions per exam. Null timestamps count only in the total."""
    submitted_at = F.col("test_submission_timestamp")
    deadline = F.col("deadline")
    submitted = join_lookup(
        attempts.filter("is_test_submitted"),
        exams.select("test_id", "test_name", "deadline"),
        ["test_id"],
        spread_by=["submission_id"],
    )
    on_time_count = F.count_if(submitted_at <= deadline)
    return (
        submitted.groupBy("test_id", "test_name")
        .agg(
            F.count("*").alias("total_submitted_attempts"),
            on_time_count.alias("submitted_on_time_count"),
            F.count_if(submitted_at > deadline).alias("submitted_late_count"),
            percentage(on_time_count, F.count("*")).alias(
                "percentage_submitted_on_time"
            ),
        )
        .orderBy(F.desc("percentage_submitted_on_time"), "test_id")
    )


def sessions_per_completion(attempts: DataFrame, exams: DataFrame) -> DataFrame:
    """Return the mean number of initial sessions per student, per exam, over completed attempts."""
    students_col = "unique_students_who_completed"
    sessions_col = "total_sessions_for_test"
    ratio = (F.col(sessions_col) / F.col(students_col)).alias(
        "avg_sessions_per_student_per_test"
    )
    return (
        attempts.filter("is_test_completed AND student_id IS NOT NULL")
        .groupBy("test_id")
        .agg(
            F.count_distinct("student_id").alias(students_col),
            F.count_distinct("session_id").alias(sessions_col),
        )
        .join(exams, "test_id")
        .select("test_id", "test_name", students_col, sessions_col, ratio)
        .orderBy(F.desc("avg_sessions_per_student_per_test"), "test_id")
    )


def outcomes_by_status(attempts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count started, completed and incomplete attempts per status name (null if unknown)."""
    measures = {
        "tests_started": F.count("*"),
        "tests_completed": F.count_if("is_test_completed"),
        "tests_not_completed": F.count_if(~F.col("is_test_completed")),
        "tests_with_session": F.count("session_id"),
    }
    counts_by_id = attempts.groupBy("status_id").agg(
        *[m.alias(name) for name, m in measures.items()]
    )
    joined = counts_by_id.join(statuses, "status_id", "left")
    return joined.groupBy("status_name").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
