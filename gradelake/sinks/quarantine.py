"""Quarantine table for rejected messages, each with its rejection reason and raw payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators.frames import union_all
from gradelake.operators.merge import DELETED_COL, RANK_COL
from gradelake.schemas import BRONZE_SCHEMA, MESSAGE_KEY
from gradelake.sinks.keyed import KeyedTable

COLUMNS = (*BRONZE_SCHEMA.names, "reason", "id", "broken_rules")


class Quarantine(KeyedTable):
    """Stores each rejected message once. A replay does not re-quarantine released messages."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, MESSAGE_KEY)

    def admit(self, *classified_dfs: DataFrame) -> None:
        """Quarantine the classified messages that have a non-null ``reason``."""
        rejected_dfs = (
            df.filter("reason IS NOT NULL").drop("image", "before")
            for df in classified_dfs
        )
        self._record(union_all(rejected_dfs), released=False)

    def release(self, messages_df: DataFrame) -> None:
        """Release messages permanently. Only their topic, partition and offset are required."""
        self._record(messages_df.select(*MESSAGE_KEY), released=True)

    def _record(self, messages_df: DataFrame, released: bool) -> None:
        columns = [name for name in COLUMNS if name in messages_df.columns]
        rank = F.array(F.lit(released).cast("long"))
        self.merge(
            messages_df.select(
                *columns, rank.alias(RANK_COL), F.lit(released).alias(DELETED_COL)
            )
        )
