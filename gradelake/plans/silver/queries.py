"""Queries that merge the bronze change log into copies of the silver tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.functions.times import utc_date
from gradelake.operators.changes import parse_table_changes
from gradelake.operators.frames import last_per_key
from gradelake.operators.merge import (
    merge_versions,
    newest_versions,
    build_row_versions,
)
from gradelake.plans.quality.rules import CONDITIONS_BY_TABLE
from gradelake.plans.silver.reports import summarize_net_changes, get_rule_rejections
from gradelake.schemas import (
    ANSWERS,
    ATTEMPTS,
    CDC_TABLES,
    QUESTIONS,
    SESSIONS,
    STRING,
    STUDENT_DIRECTORY,
)
from gradelake.scratch import materialize, create_scratch_folder
from gradelake.sinks.quarantine import Quarantine
from gradelake.sources.tables import Tables
from gradelake.streaming.silver import SilverJob, SilverTable, SoftDeleteTable


def silver_submission_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts table after applying its stream of inserts, updates and deletes."""
    inputs = Tables(spark, data_dir)
    work_dir = create_scratch_folder(spark, "silver")
    job = SilverJob([SilverTable.under(spark, ATTEMPTS, work_dir)])
    job.seed(inputs.read)
    return job.catch_up(inputs.stream("bronze_changes"), f"{work_dir}/checkpoint")


def silver_initial_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the sessions table from the first micro-batch and merge later batches into it."""
    inputs = Tables(spark, data_dir)
    work_dir = create_scratch_folder(spark, "silver")
    job = SilverJob([SilverTable.under(spark, SESSIONS, work_dir)])
    return job.catch_up(inputs.stream("bronze_changes"), f"{work_dir}/checkpoint")


def silver_all_tables_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all CDC tables from one stream and summarize the net changes per table."""
    inputs = Tables(spark, data_dir)
    work_dir = create_scratch_folder(spark, "silver")
    tables = [SilverTable.under(spark, source, work_dir) for source in CDC_TABLES]
    job = SilverJob(tables, Quarantine(spark, f"{work_dir}/quarantine"))
    job.seed(inputs.read)
    job.catch_up(inputs.stream("bronze_changes"), f"{work_dir}/checkpoint")
    return summarize_net_changes(job, inputs.read)


def silver_rule_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes that pass the data quality rules and return the quarantined ones."""
    inputs = Tables(spark, data_dir)
    work_dir = create_scratch_folder(spark, "silver")
    tables = [
        SilverTable.under(
            spark, source, work_dir, rules=CONDITIONS_BY_TABLE[source.name]
        )
        for source in CDC_TABLES
        if source.name in CONDITIONS_BY_TABLE
    ]
    job = SilverJob(tables, Quarantine(spark, f"{work_dir}/quarantine"))
    job.seed(inputs.read)
    job.catch_up(inputs.stream("bronze_changes"), f"{work_dir}/checkpoint")
    return get_rule_rejections(job)


def silver_state_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 7, 12, tzinfo=UTC),
) -> DataFrame:
    """Return the answers table at commit time ``as_of``, including late-arriving changes."""
    inputs = Tables(spark, data_dir)
    is_committed = F.col("ts_ms") <= F.unix_millis(F.lit(as_of))
    versions_df = build_row_versions(
        parse_table_changes(inputs.bronze, ANSWERS).filter(is_committed), ANSWERS.keys
    )
    latest_df = materialize(newest_versions(versions_df, ANSWERS.keys))
    return merge_versions(
        inputs.answers.select(*ANSWERS.image.names), latest_df, ANSWERS.keys
    )


def cdc_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge questions with soft deletes, so that existing answers can still join to them."""
    inputs = Tables(spark, data_dir)
    table = SoftDeleteTable.under(
        spark, QUESTIONS, create_scratch_folder(spark, "silver")
    )
    table.seed(inputs.questions)
    table.apply(inputs.bronze)
    return table.read().select(*QUESTIONS.image.names, "is_deleted")


def cdc_composite_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current answer per attempt and question, merged on that composite key."""
    inputs = Tables(spark, data_dir)
    value_cols = ("is_correct", "submitted_at")
    source = ANSWERS.keyed_by("submission_id", "question_id").only(*value_cols)
    answers_df = inputs.answers.select(*source.image.names).dropna(
        subset=list(source.keys)
    )
    table = SilverTable.under(spark, source, create_scratch_folder(spark, "silver"))
    table.seed(last_per_key(answers_df, source.keys, ["id"]))
    table.apply(inputs.bronze)
    return table.read().select(
        *source.keys, F.col("id").alias("answer_id"), *value_cols
    )


def cdc_natural_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a student directory keyed by email, handling updates that change the email itself."""
    inputs = Tables(spark, data_dir)
    work_dir = create_scratch_folder(spark, "silver")
    current_df = inputs.student_history.filter("is_current AND email IS NOT NULL")
    latest_df = last_per_key(
        current_df, STUDENT_DIRECTORY.keys, ["start_date", "student_id"]
    )
    table = SilverTable.under(spark, STUDENT_DIRECTORY, work_dir)
    table.seed(latest_df.select(*STUDENT_DIRECTORY.silver_schema.names))
    merged_df = SilverJob([table]).catch_up(
        inputs.stream("bronze_changes"), f"{work_dir}/checkpoint"
    )
    return merged_df.select(
        "email", "student_name", utc_date("enrollment_date").alias("enrolled_on")
    )


def cdc_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sessions, evolving the table schema when the source adds ``device_type``."""
    inputs = Tables(spark, data_dir)
    source = SESSIONS.with_fields(device_type=STRING)
    table = SilverTable.under(spark, source, create_scratch_folder(spark, "silver"))
    table.seed(inputs.sessions)
    table.apply(inputs.bronze)
    return table.read().select(*source.image.names)
