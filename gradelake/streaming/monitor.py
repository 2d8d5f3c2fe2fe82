"""Streaming metrics for bronze ingestion volume and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.functions.times import MICROS_PER_SECOND
from gradelake.operators.log_checks import ingestion_lag_micros
from gradelake.sinks.keyed import KeyedTable
from gradelake.streaming.job import StreamJob

_WINDOW_KEYS = ["window_start", "topic"]


class LandingLag(StreamJob):
    """Maintains ``<folder>/windows``: row count and lag per topic and 15-minute ingestion window.

    Each batch upserts partial aggregates keyed by its batch number, and the affected windows are
    then re-aggregated. Late rows are therefore always included, and a replayed batch counts once.
    """

    columns = ("topic", "kafka_timestamp", "ingestion_timestamp")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.shares = KeyedTable(
            spark, f"{folder}/shares", [*_WINDOW_KEYS, "batch_number"]
        )
        self.output = KeyedTable(spark, f"{folder}/windows", _WINDOW_KEYS)

    def apply(self, batch: DataFrame) -> None:
        window_start = F.window("ingestion_timestamp", "15 minutes")["start"].alias(
            "window_start"
        )
        lag_df = batch.select(
            window_start, "topic", ingestion_lag_micros().alias("lag")
        )
        partials_df = self.shares.upsert(
            lag_df.groupBy(*_WINDOW_KEYS).agg(
                F.lit(self.batch_number).cast("long").alias("batch_number"),
                F.count("*").alias("row_count"),
                F.sum(F.col("lag").cast("decimal(19)")).alias("total_lag"),
                F.max("lag").alias("max_lag"),
            )
        )
        avg_lag = F.sum("total_lag").cast("double") / F.sum("row_count")
        by_window = self.shares.read(partials_df.select(*_WINDOW_KEYS)).groupBy(
            *_WINDOW_KEYS
        )
        self.output.upsert(
            by_window.agg(
                F.sum("row_count").alias("row_count"),
                (avg_lag / MICROS_PER_SECOND).alias("avg_lag_seconds"),
                (F.max("max_lag") / MICROS_PER_SECOND).alias("max_lag_seconds"),
            )
        )
