"""Data quality queries for the silver tables and the bronze change log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators import log_checks
from gradelake.operators.evolution import undeclared_fields
from gradelake.operators.quality import (
    orphan_keys,
    count_rule_violations,
    find_violating_rows,
)
from gradelake.plans.quality.rules import SILVER_FOREIGN_KEYS, SILVER_RULES
from gradelake.schemas import ATTEMPTS, CDC_TABLES, MESSAGE_KEY, STUDENTS, TEACHERS
from gradelake.scratch import create_scratch_folder
from gradelake.sources.tables import Tables
from gradelake.streaming.triage import Triage


def _run_triage(spark: SparkSession, data_dir: str) -> Triage:
    triage = Triage(spark, create_scratch_folder(spark, "triage"))
    triage.apply(Tables(spark, data_dir).bronze)
    return triage


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined messages with their rejection reason and raw payload."""
    return (
        _run_triage(spark, data_dir)
        .quarantine.read()
        .select(*MESSAGE_KEY, "key", "value", "reason")
    )


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined messages with wrapped payloads and flag those that are still latest."""
    triage = _run_triage(spark, data_dir)
    return triage.with_is_latest(
        triage.recover_wrapped().select(*MESSAGE_KEY, "op", "ts_ms", "id")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows that violate each data quality rule."""
    return count_rule_violations(Tables(spark, data_dir).read, SILVER_RULES)


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphaned foreign keys in silver, as a check before building gold."""
    return orphan_keys(Tables(spark, data_dir).read, SILVER_FOREIGN_KEYS)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types sent by the source to detect new columns and invalid values."""
    return log_checks.profile_fields(Tables(spark, data_dir).bronze)


def freshness_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 3, 9, 0, 5, tzinfo=UTC),
) -> DataFrame:
    """Report volume, ingestion lag and staleness per topic, as of ``now``."""
    return log_checks.compute_freshness(Tables(spark, data_dir).bronze, F.lit(now))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from bronze."""
    return log_checks.find_offset_gaps(Tables(spark, data_dir).bronze)


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-topic count and lag of changes that arrive after a newer one for the same row."""
    return log_checks.count_late_changes(Tables(spark, data_dir).bronze)


def approx_hot_change_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot keys that account for at least 1% of their topic's messages."""
    return log_checks.find_hot_message_keys(Tables(spark, data_dir).bronze)


def quality_violating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows counted in the quality report, with the rules each one violates."""
    return find_violating_rows(Tables(spark, data_dir).read, SILVER_RULES)


def undeclared_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that schema evolution would add to silver, and when each was first seen."""
    bronze_df = Tables(spark, data_dir).bronze
    return undeclared_fields(bronze_df, [*CDC_TABLES, STUDENTS, TEACHERS])


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing changes: attempt updates whose before image differs from the prior change."""
    return log_checks.find_before_image_mismatches(
        Tables(spark, data_dir).bronze, ATTEMPTS
    )
