"""Queries that ingest broker messages and parse the bronze log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators import changes, log_checks
from gradelake.schemas import ATTEMPTS
from gradelake.scratch import create_scratch_folder
from gradelake.sources.tables import Tables
from gradelake.streaming.bronze import BronzeTable, ReplayDeduplicator, RoutedBronze


def bronze_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every raw broker record into a bronze table exactly once."""
    scratch_dir = create_scratch_folder(spark, "bronze")
    records = Tables(spark, folder).stream("topic_records")
    return BronzeTable(spark, f"{scratch_dir}/bronze").catch_up(
        records, f"{scratch_dir}/checkpoint"
    )


def bronze_route_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest into a topic-partitioned table and count the records per topic and partition."""
    scratch_dir = create_scratch_folder(spark, "bronze")
    records = Tables(spark, folder).stream("topic_records")
    ingested = RoutedBronze(spark, f"{scratch_dir}/bronze").catch_up(
        records, f"{scratch_dir}/checkpoint"
    )
    return ingested.groupBy("topic", "partition").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("null_values"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def stream_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the broker stream, deduplicating redelivered messages."""
    scratch_dir = create_scratch_folder(spark, "bronze")
    records = Tables(spark, folder).stream("topic_records")
    return ReplayDeduplicator(spark, f"{scratch_dir}/messages").catch_up(
        records, f"{scratch_dir}/checkpoint"
    )


def replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered bronze rows and flag messages resent by the producer."""
    return log_checks.deduplicate_messages(Tables(spark, folder).bronze)


def cdc_parse_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CDC envelope of every bronze message without requiring its table schema."""
    return changes.parse_envelopes(Tables(spark, folder).bronze)


def cdc_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Build a flat, typed feed of attempt upserts and deletes, each with its previous status."""
    return changes.build_change_feed(
        Tables(spark, folder).bronze, ATTEMPTS, previous=("status_id",)
    )


def cdc_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently ingested change for each key, across all topics."""
    return changes.get_last_ingested_changes(Tables(spark, folder).bronze)
