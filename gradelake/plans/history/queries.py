"""Queries that maintain, read and audit history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators import history
from gradelake.operators.as_of import join_as_of
from gradelake.operators.changes import parse_table_changes
from gradelake.operators.frames import union_all
from gradelake.schemas import (
    ATTEMPTS,
    PROCESSED_AT,
    STUDENT_HISTORY,
    TEACHER_HISTORY,
    Dimension,
)
from gradelake.scratch import create_scratch_folder
from gradelake.sources.tables import Tables
from gradelake.streaming.history import HistoryJob, HistoryTable


def _run(
    tables: Tables, dimension: Dimension, seed: bool = True, hourly: bool = False
) -> DataFrame:
    work_dir = create_scratch_folder(tables.spark, "history")
    job = HistoryJob(HistoryTable(tables.spark, dimension, work_dir), hourly)
    if seed:
        job.seed(tables.read)
    return job.catch_up(
        tables.stream("bronze_changes", at_once=True), f"{work_dir}/checkpoint"
    )


def scd2_student_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the student history after one SCD2 run, tracking name, email and enrollment date."""
    return _run(Tables(spark, folder), STUDENT_HISTORY).drop("surrogate_id")


def scd2_teacher_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the teacher history after one SCD2 run, tracking name and email."""
    return _run(Tables(spark, folder), TEACHER_HISTORY).drop("surrogate_id")


def scd2_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the student history after an initial load from bronze alone."""
    return _run(Tables(spark, folder), STUDENT_HISTORY, seed=False).drop("surrogate_id")


def scd2_hourly_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the student history with all versions that missed hourly runs would have created."""
    backfilled = _run(Tables(spark, folder), STUDENT_HISTORY, hourly=True)
    return backfilled.drop("surrogate_id", PROCESSED_AT)


def scd2_detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the next run by classifying students as new, changed, unchanged or deleted."""
    tables = Tables(spark, folder)
    changes = history.get_scd2_changes(tables.bronze, STUDENT_HISTORY)
    return history.preview_scd2_changes(
        tables.student_history, changes, STUDENT_HISTORY
    )


def scd2_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return every student version with a stable surrogate key for fact tables to reference."""
    surrogate_id = history.surrogate_id("student_id").alias("surrogate_id")
    versions = Tables(spark, folder).student_history
    return versions.select(
        "student_id", "start_date", "end_date", "is_current", surrogate_id
    )


def scd2_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit both SCD2 tables for overlaps, gaps, inverted periods and incorrect current flags."""
    tables = Tables(spark, folder)
    return union_all(
        history.find_integrity_violations(tables.read(dimension.name), dimension.key)
        .withColumnRenamed(dimension.key, "entity_id")
        .select(F.lit(label).alias("dimension"), "*")
        for label, dimension in {
            "student": STUDENT_HISTORY,
            "teacher": TEACHER_HISTORY,
        }.items()
    )


def attempt_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the validity periods of each attempt's statuses from the change log."""
    changes = parse_table_changes(
        Tables(spark, folder).bronze, ATTEMPTS.only("status_id")
    )
    return history.compute_validity_periods(changes, ["status_id"]).withColumnRenamed(
        "id", "submission_id"
    )


def attempts_with_student_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return every attempt with its student's name and email as of the attempt's start time."""
    tables = Tables(spark, folder)
    attempts = tables.attempts.selectExpr(
        "id AS submission_id", "student_id", "start_time"
    )
    versions = tables.student_history.select(
        "student_id", "start_date", "end_date", "student_name", "email"
    )
    joined = join_as_of(attempts, versions, "student_id", "submission_id", "start_time")
    return joined.drop("end_date").withColumnRenamed("start_date", "version_start_date")
