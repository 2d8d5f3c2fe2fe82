"""Live gold-layer dashboard panels computed from the current state of a CDC table.

Updates and deletes require retractions, which streaming aggregations do not support. Each panel
therefore stores the table's rows and is computed from them, or from partial aggregates over blocks
of consecutive ids. A batch writes only the rows and aggregates that it changes. Counters are never
incremented, so a replayed batch cannot be double-counted.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.functions.exam_rules import session_expiry
from gradelake.functions.times import utc_date
from gradelake.operators.changes import parse_table_changes
from gradelake.operators.merge import (
    commit_time_ms,
    newest_versions,
    build_row_versions,
)
from gradelake.schemas import ATTEMPTS, SESSIONS, SourceTable
from gradelake.scratch import materialize
from gradelake.sinks.keyed import KeyedTable
from gradelake.sinks.segments import SegmentedTable
from gradelake.streaming.job import StreamJob

BLOCK_BITS = 16


def with_block(df: DataFrame) -> DataFrame:
    """Add a ``block`` column that buckets ids into ranges of size ``2 ** BLOCK_BITS``."""
    return df.withColumn("block", F.shiftright("id", BLOCK_BITS))


class LivePanel(StreamJob):
    """Maintains ``<folder>/panel`` from the rows of ``source`` that match ``condition``.

    Panels that can grow large should set ``key`` so that they are upserted, not overwritten.
    """

    source: SourceTable
    condition: str
    key: str | None = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        path, key = f"{folder}/panel", self.key
        self.sources = [self.source]
        self.rows = KeyedTable(spark, f"{folder}/rows", ["block", "id"])
        self.output = (
            KeyedTable(spark, path, [key]) if key else SegmentedTable(spark, path)
        )

    def seed(self, load_snapshot: Callable[[str], DataFrame]) -> None:
        snapshot_df = load_snapshot(self.source.name).select(*self.source.image.names)
        self.rows.seed(with_block(snapshot_df.filter(self.condition)))

    def apply(self, batch: DataFrame) -> None:
        versions_df = build_row_versions(
            parse_table_changes(batch, self.source), ["id"]
        )
        if self.output.exists():
            versions_df = materialize(newest_versions(versions_df, ["id"]))
            if versions_df.isEmpty():
                return
        panel_df = self.combine(
            self.summaries(self.rows.merge(with_block(versions_df)))
        )
        if self.key:
            self.output.upsert_differences(panel_df)
        else:
            self.output.replace(panel_df)

    def summaries(self, changes_df: DataFrame) -> DataFrame:
        """Return the input to :meth:`combine` after ``changes_df`` has been merged.

        Defaults to the stored rows that match ``condition``.
        """
        return self.rows.read().filter(self.condition)

    @abstractmethod
    def combine(self, summaries_df: DataFrame) -> DataFrame:
        """Compute the panel from the output of :meth:`summaries`."""


class ActiveExams(LivePanel):
    """Active session and student counts for each exam in progress."""

    source = SESSIONS.only("student_id", "test_id", "is_active")
    condition = "is_active AND test_id IS NOT NULL"
    key = "test_id"

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("test_id").agg(
            F.count("*").alias("active_sessions"),
            F.count_distinct("student_id").alias("active_students"),
        )


class OnlineTotals(LivePanel):
    """A single row with exact counts of online students, active sessions and active exams."""

    source = SESSIONS.only("student_id", "test_id", "is_active")
    condition = "is_active"

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.agg(
            F.count_distinct("student_id").alias("live_students"),
            F.count("*").alias("active_sessions"),
            F.count_distinct("test_id").alias("active_tests"),
        )


class SessionTimeouts(LivePanel):
    """Sessions that are still active after their TTL has expired.

    The clock is the latest commit time seen on the sessions topic, so a session is listed as
    soon as any message advances the clock past its expiry, and a backlog causes no false positives.
    """

    source = SESSIONS.only(
        "student_id", "test_id", "start_time", "ttl_minutes", "is_active"
    )
    condition = "is_active"
    key = "session_id"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.clock = SegmentedTable(spark, f"{folder}/clock")

    def summaries(self, changes_df: DataFrame) -> DataFrame:
        commit_times_df = changes_df.select(commit_time_ms().alias("ts_ms"))
        if self.clock.exists():
            commit_times_df = commit_times_df.union(self.clock.read())
        self.clock.replace(commit_times_df.agg(F.max("ts_ms").alias("ts_ms")))
        return super().summaries(changes_df)

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.select(
            F.col("id").alias("session_id"),
            "student_id",
            "test_id",
            session_expiry("start_time", "ttl_minutes").alias("expires_at"),
        ).filter(F.unix_millis("expires_at") < self.clock.read().scalar())


class DailyCompletions(LivePanel):
    """Completed attempts per UTC day of submission."""

    source = ATTEMPTS.only("submission_time", "is_completed")
    condition = "is_completed"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.blocks = KeyedTable(spark, f"{folder}/blocks", ["block"])

    def summaries(self, changes_df: DataFrame) -> DataFrame:
        affected_blocks_df = (
            changes_df.select("block") if self.blocks.exists() else None
        )
        completed_df = self.rows.read(affected_blocks_df).filter(self.condition)
        completion_date = utc_date("submission_time").alias("completion_date")
        counts_df = completed_df.groupBy("block", completion_date).count()
        # Each block has a bounded number of attempts, so the collected list is bounded too.
        daily_counts = F.sort_array(
            F.collect_list(F.struct("completion_date", "count"))
        )
        self.blocks.upsert_differences(
            counts_df.groupBy("block").agg(daily_counts.alias("days")),
            affected_blocks_df,
        )
        return self.blocks.read().select(F.inline("days"))

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("completion_date").agg(
            F.sum("count").alias("completed_tests")
        )
