"""Scheduled job that maintains an SCD Type 2 history from bronze."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators.frames import conform_to_schema, empty_frame
from gradelake.operators.history import (
    CLOSED_AT_COL,
    get_scd2_changes,
    surrogate_id,
    compute_scd2_updates,
)
from gradelake.schemas import TIMESTAMP, Dimension, extend_schema
from gradelake.scratch import materialize
from gradelake.sinks.keyed import KeyedTable
from gradelake.streaming.job import StreamJob


class HistoryTable:
    """The SCD Type 2 history of a dimension, stored in ``<folder>/<name>`` with surrogate keys."""

    def __init__(self, spark: SparkSession, dimension: Dimension, folder: str) -> None:
        self.dimension = dimension
        self.stored = KeyedTable(
            spark, f"{folder}/{dimension.name}", [dimension.key, "start_date"]
        )
        self._schema = extend_schema(dimension.schema, **{CLOSED_AT_COL: TIMESTAMP})

    def exists(self) -> bool:
        return self.stored.exists()

    def read(self) -> DataFrame:
        return self.stored.read().select(*self.dimension.schema.names, "surrogate_id")

    def seed(self, history_df: DataFrame) -> None:
        """Initialize the table from ``history_df``, unless it already exists."""
        self.stored.seed(
            self._checked(history_df.withColumn(CLOSED_AT_COL, F.lit(None)))
        )

    def apply_steps(self, changes_df: DataFrame) -> None:
        """Close old versions and insert new ones in one write, creating the table if needed."""
        if self.exists():
            existing_df = self.stored.read(changes_df.select(self.dimension.key))
        else:
            existing_df = empty_frame(self.stored.spark, self._schema)
        self.stored.upsert(
            self._checked(compute_scd2_updates(existing_df, changes_df, self.dimension))
        )

    def _checked(self, versions_df: DataFrame) -> DataFrame:
        conformed_df = conform_to_schema(versions_df, self._schema)
        return conformed_df.withColumn("surrogate_id", surrogate_id(self.dimension.key))


class HistoryJob(StreamJob):
    """Applies bronze rows added since the last checkpoint. Run :meth:`catch_up` every hour.

    Each run creates at most one version per entity. With ``hourly``, it creates one per entity and
    ingestion hour instead, which backfills the versions of missed runs. A run must be a single
    batch, so rate-limited streams, which would split it into several, are rejected.
    """

    def __init__(self, table: HistoryTable, hourly: bool = False) -> None:
        self.output = table
        self.hourly = hourly
        self.sources = [table.dimension.source]

    def prepare(self, stream: DataFrame) -> DataFrame:
        leaves = stream._jdf.queryExecution().analyzed().collectLeaves()
        sources = (
            leaves.apply(i).productIterator().mkString() for i in range(leaves.size())
        )
        if rate_limit := re.search(
            r"max\w+PerTrigger(?= ->)", "".join(sources), re.IGNORECASE
        ):
            raise ValueError(
                f"{rate_limit[0]} would make the history depend on the size of batches."
            )
        return super().prepare(stream)

    def seed(self, load_snapshot: Callable[[str], DataFrame]) -> None:
        self.output.seed(load_snapshot(self.output.dimension.name))

    def apply(self, batch: DataFrame) -> None:
        changes_df = materialize(
            get_scd2_changes(batch, self.output.dimension, self.hourly)
        )
        self.output.apply_steps(changes_df)
