"""Queries on application health, exams and engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelake.plans.insights import exams, health, items, logins, students
from gradelake.sources.tables import Tables


def post_expiry_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find answers that the application accepted after their session had expired."""
    tables = Tables(spark, folder)
    return health.find_answers_after_expiry(tables.answers, tables.sessions)


def failed_store_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Count attempts with a failed store call, and the students affected, per exam."""
    tables = Tables(spark, folder)
    return health.count_store_failures(tables.attempts, tables.statuses)


def attempt_score_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile completed attempts' scores with their answers to find data loss or scoring bugs."""
    tables = Tables(spark, folder)
    return health.find_score_mismatches(
        tables.attempts, tables.answers, tables.questions
    )


def skipped_question_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find attempts that moved past questions with no stored answer, a sign of failed writes."""
    tables = Tables(spark, folder)
    return health.find_skipped_pages(tables.attempts, tables.answers, tables.questions)


def session_resume_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each later session of an attempt resumed where the previous one stopped."""
    tables = Tables(spark, folder)
    return logins.check_resume_pages(
        tables.sessions, tables.attempts, tables.answers, tables.questions
    )


def exam_item_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute item discrimination per question and reliability per exam."""
    tables = Tables(spark, folder)
    return items.compute_item_statistics(
        tables.attempts, tables.answers, tables.questions
    )


def concurrent_sessions_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Measure application load as concurrent sessions and students per minute."""
    return health.compute_concurrency_by_minute(Tables(spark, folder).sessions)


def attempt_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, minimum and maximum attempt duration per exam."""
    return exams.compute_duration_stats(Tables(spark, folder).attempts)


def sessions_used_per_test(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total sessions used by the students who completed each exam."""
    tables = Tables(spark, folder)
    return exams.sessions_used(tables.attempts, tables.sessions)


def abandonment_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Report the pages where students dropped off in exams they never completed."""
    tables = Tables(spark, folder)
    return exams.compute_drop_off_pages(tables.attempts, tables.sessions)


def exam_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per exam with its starts, completions, median score, sessions and answers."""
    tables = Tables(spark, folder)
    return exams.build_scorecard(
        tables.exams, tables.attempts, tables.sessions, tables.answers
    )


def teacher_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count starts, completions and students by teacher and day, with subtotals for drill-down."""
    tables = Tables(spark, folder)
    return exams.build_teacher_rollup(tables.attempts, tables.exams)


def revisit_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per question, whether resubmitted answers became correct or incorrect."""
    return exams.revisit_outcomes(Tables(spark, folder).answers)


def approx_question_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail answer times, which are more robust to outliers than the mean."""
    return exams.estimate_time_percentiles(Tables(spark, folder).answers)


def approx_active_students(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and weekly active students."""
    return students.active_students(Tables(spark, folder).sessions)


def linked_student_accounts(
    spark: SparkSession,
    folder: str,
    placeholder_email: str = students.PLACEHOLDER_EMAIL,
) -> DataFrame:
    """Group student accounts that likely belong to the same person, based on shared emails."""
    return students.find_linked_accounts(
        Tables(spark, folder).student_history, placeholder_email
    )
