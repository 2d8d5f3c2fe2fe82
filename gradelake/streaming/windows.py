"""Exact distinct counts over event-time windows, with no limit on lateness.

Each job stores the events it counts (the window members) in an event table by window. A batch
appends its events, recomputes only the affected windows, and upserts the results.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradelake.functions.exam_rules import is_failure
from gradelake.operators.changes import parse_table_changes
from gradelake.operators.joins import join_lookup
from gradelake.schemas import (
    ANSWERS,
    ATTEMPTS,
    BOOLEAN,
    LONG,
    STATUSES,
    STRING,
    TIMESTAMP,
    struct_of,
)
from gradelake.scratch import materialize
from gradelake.session import run_concurrently
from gradelake.sinks.events import EventTable
from gradelake.sinks.keyed import KeyedTable
from gradelake.streaming.job import StreamJob


class WindowCounts(StreamJob):
    """Maintains ``<folder>/windows``, with one row per combination of ``keys``."""

    member_schema: StructType
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.seen = EventTable(
            spark, f"{folder}/members", self.member_schema, "window_start"
        )
        self.output = KeyedTable(spark, f"{folder}/windows", self.keys)

    def apply(self, batch: DataFrame) -> None:
        new_events = materialize(self.members(batch).distinct())
        # This snapshots the file listing, so the append below can run concurrently.
        stored_events = self.seen.around(new_events)
        affected_keys = new_events.select(*self.keys).distinct()
        prior_events = join_lookup(
            stored_events, affected_keys, self.keys, "left_semi", spread_by=["id"]
        )
        window_counts = (
            new_events.unionByName(prior_events).groupBy(*self.keys).agg(*self.counts())
        )
        writes = [
            partial(self.output.upsert, window_counts),
            partial(self.seen.append, new_events),
        ]
        run_concurrently(batch.sparkSession, writes)

    @abstractmethod
    def members(self, batch: DataFrame) -> DataFrame:
        """Return the batch's events assigned to windows, as rows of ``member_schema``."""

    @abstractmethod
    def counts(self) -> list[Column]:
        """Return the per-window aggregate expressions. Duplicate events must not affect them."""


class AnswerThroughput(WindowCounts):
    """Counts answers, correct answers and active attempts per five minutes of submission time."""

    member_schema = struct_of(
        window_start=TIMESTAMP, id=LONG, submission_id=LONG, is_correct=BOOLEAN
    )
    keys = ("window_start",)
    sources = (ANSWERS,)

    def members(self, batch: DataFrame) -> DataFrame:
        source = ANSWERS.only("submission_id", "is_correct", "submitted_at")
        answers = (
            parse_table_changes(batch, source).filter("op = 'c'").select("image.*")
        )
        window_start = F.window("submitted_at", "5 minutes")["start"].alias(
            "window_start"
        )
        return answers.select(window_start, "id", "submission_id", "is_correct")

    def counts(self) -> list[Column]:
        return [
            F.count_distinct("id").alias("answers"),
            F.count_distinct(F.when(F.col("is_correct"), F.col("id"))).alias(
                "correct_answers"
            ),
            F.count_distinct("submission_id").alias("attempts"),
        ]


class FailureSpikes(WindowCounts):
    """Counts attempts whose submission failed, per status, in 1-hour windows sliding by 15 minutes.

    This monitors application health, so a failure still counts after a successful retry.
    Status names are reloaded for every batch.
    """

    member_schema = struct_of(window_start=TIMESTAMP, status_name=STRING, id=LONG)
    keys = ("window_start", "status_name")
    sources = (ATTEMPTS,)
    _snapshot_of: Callable[[str], DataFrame] | None = None

    def seed(self, load_snapshot: Callable[[str], DataFrame]) -> None:
        self._snapshot_of = load_snapshot

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self._snapshot_of is None:
            raise ValueError(
                "This job needs a snapshot in which to look up the status names."
            )
        return super().prepare(stream)

    def members(self, batch: DataFrame) -> DataFrame:
        failure_statuses = self._snapshot_of(STATUSES.name).filter(
            is_failure("status_name")
        )
        commit_time_expr = "timestamp_micros(try_multiply(ts_ms, 1000)) AS committed"
        submissions = (
            parse_table_changes(batch, ATTEMPTS.only("status_id", "is_submitted"))
            .filter("op IN ('c', 'u') AND image.is_submitted")
            .selectExpr("id", "image.status_id", commit_time_expr)
        )
        status_names = failure_statuses.selectExpr("id AS status_id", "status_name")
        failures = join_lookup(
            submissions, status_names, ["status_id"], spread_by=["id", "committed"]
        )
        window_start = F.window("committed", "1 hour", "15 minutes")["start"].alias(
            "window_start"
        )
        return failures.select(window_start, "status_name", "id")

    def counts(self) -> list[Column]:
        return [F.count_distinct("id").alias("failed_attempts")]
