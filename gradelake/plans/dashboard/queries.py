"""Dashboard reports computed directly from silver, and the job that writes them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelake.operators.frames import row_counts
from gradelake.plans.dashboard import attempts, journeys, questions, sessions
from gradelake.plans.dashboard.refresh import GOLD_INPUTS, refresh_dashboard
from gradelake.plans.gold.refresh import refresh_star
from gradelake.plans.gold.view import GoldView
from gradelake.scratch import create_scratch_folder
from gradelake.sinks.catalog import Database
from gradelake.sources.tables import Tables


def tests_started(spark: SparkSession, folder: str) -> DataFrame:
    """Count started attempts."""
    return attempts.started(GoldView(spark, folder).attempts)


def tests_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Count completed attempts."""
    return attempts.completed(GoldView(spark, folder).attempts)


def tests_not_completed_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Count incomplete attempts by reason."""
    gold = GoldView(spark, folder)
    return attempts.not_completed_by_reason(gold.attempts, gold.statuses)


def failed_submission_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of submitted attempts that ended in each failure status."""
    gold = GoldView(spark, folder)
    return attempts.failure_rate(gold.attempts, gold.statuses)


def submission_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Count on-time and late submissions per exam."""
    gold = GoldView(spark, folder)
    return attempts.timeliness(gold.attempts, gold.exams)


def sessions_per_completed_test(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean number of initial sessions per student, per exam, over completed attempts."""
    gold = GoldView(spark, folder)
    return attempts.sessions_per_completion(gold.attempt_fact, gold.exams)


def question_timeline(
    spark: SparkSession,
    folder: str,
    submission_id: int | None = None,
    student_id: int | None = None,
) -> DataFrame:
    """Return the answer timeline of every attempt, optionally filtered by attempt or student."""
    gold = GoldView(spark, folder)
    return journeys.timeline(
        gold.answers, gold.questions, gold.attempts, submission_id, student_id
    )


def question_funnel(
    spark: SparkSession, folder: str, test_id: int | None = None
) -> DataFrame:
    """Count the students who reach each question, optionally filtered by exam."""
    gold = GoldView(spark, folder)
    return journeys.question_funnel(
        gold.answer_fact, gold.questions, gold.attempts, test_id
    )


def funnel_to_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Return every exam's funnel from the start, through each question, to submission."""
    gold = GoldView(spark, folder)
    return journeys.submission_funnel(gold.answer_fact, gold.questions, gold.attempts)


def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session with its exam, actual duration and number of questions answered."""
    gold = GoldView(spark, folder)
    return sessions.details(gold.sessions, gold.answers, gold.exams)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean session duration, session and exam counts, and sessions per student."""
    return sessions.summary(GoldView(spark, folder).sessions)


def slowest_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten questions with the longest mean answer time."""
    gold = GoldView(spark, folder)
    return questions.slowest(gold.answers, gold.questions)


def most_correct_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten questions with the highest percentage of correct answers."""
    gold = GoldView(spark, folder)
    return questions.most_correct(gold.answers, gold.questions)


def most_wrong_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten questions with the highest percentage of incorrect answers."""
    gold = GoldView(spark, folder)
    return questions.most_wrong(gold.answers, gold.questions)


def most_revisited_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequently revisited questions."""
    gold = GoldView(spark, folder)
    return questions.most_revisited(gold.answers, gold.questions)


def time_by_category_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean answer time per question category and difficulty level."""
    gold = GoldView(spark, folder)
    return questions.time_by_category(gold.answers, gold.questions)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold once, write all fifteen reports from it, and return their row counts."""
    gold = Database.scratch(spark)
    refresh_star(Tables(spark, folder), gold, GOLD_INPUTS)
    reports = refresh_dashboard(
        spark, gold.location, create_scratch_folder(spark, "dashboard")
    )
    return row_counts(reports, "report_name")
