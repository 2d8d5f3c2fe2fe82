"""Queries that run a streaming job over the bronze change log and return its final state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gradelake.scratch import create_scratch_folder
from gradelake.sources.tables import Tables
from gradelake.streaming import panels, windows
from gradelake.streaming.alerts import ExpiryAlerts
from gradelake.streaming.job import StreamJob
from gradelake.streaming.monitor import LandingLag
from gradelake.streaming.progress import AttemptProgress

JobType = Callable[[SparkSession, str], StreamJob]


def _run(spark: SparkSession, folder: str, job_factory: JobType) -> DataFrame:
    tables = Tables(spark, folder)
    work_dir = create_scratch_folder(spark, "live")
    job = job_factory(spark, work_dir)
    job.seed(tables.read)
    return job.catch_up(tables.stream("bronze_changes"), f"{work_dir}/checkpoint")


def live_active_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exams currently in progress."""
    return _run(spark, folder, panels.ActiveExams)


def live_student_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count online students, active sessions and active exams."""
    return _run(spark, folder, panels.OnlineTotals)


def stream_session_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find sessions that exceeded their TTL without being closed by the application."""
    return _run(spark, folder, panels.SessionTimeouts)


def stream_daily_completed_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Count completed attempts per day, applying retractions for updates and deletes."""
    return _run(spark, folder, panels.DailyCompletions)


def stream_answer_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Count answers and active attempts in five-minute event-time windows."""
    return _run(spark, folder, windows.AnswerThroughput)


def stream_failure_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed submissions per status in a one-hour sliding window."""
    return _run(spark, folder, windows.FailureSpikes)


def stream_post_expiry_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on answers accepted after session expiry by joining the answer and session streams."""
    return _run(spark, folder, ExpiryAlerts)


def stream_attempt_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Track each attempt's progress from the answer stream."""
    return _run(spark, folder, AttemptProgress)


def stream_landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts and ingestion lag per topic and 15-minute window to detect stalls."""
    return _run(spark, folder, LandingLag)
