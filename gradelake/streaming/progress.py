"""Live progress for each attempt, maintained incrementally from the answers stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators.changes import parse_table_changes
from gradelake.operators.merge import (
    newest_versions,
    build_row_versions,
    drop_tombstones,
)
from gradelake.schemas import ANSWERS
from gradelake.scratch import materialize
from gradelake.sinks.keyed import KeyedTable
from gradelake.streaming.job import StreamJob
from gradelake.streaming.panels import with_block

_SOURCE = ANSWERS.only("submission_id", "question_id", "submitted_at")
_ANSWER_KEY = ["block", "id"]
_PARTIAL_AGGREGATE_KEY = ["submission_id", "block"]


class AttemptProgress(StreamJob):
    """Maintains ``<folder>/progress``: answer count, distinct questions and the latest answer.

    Answers are stored because they can be updated, reassigned or deleted. The output is rolled up
    from ``parts``: one partial aggregate per attempt and block of answer ids. A batch recomputes
    only the affected partial aggregates, so even a heavily skewed attempt needs no full recount.
    """

    sources = (_SOURCE,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.answers = KeyedTable(spark, f"{folder}/answers", _ANSWER_KEY)
        self.parts = KeyedTable(spark, f"{folder}/parts", _PARTIAL_AGGREGATE_KEY)
        self.output = KeyedTable(spark, f"{folder}/progress", ["submission_id"])

    def apply(self, batch: DataFrame) -> None:
        versions = with_block(
            build_row_versions(parse_table_changes(batch, _SOURCE), ["id"])
        )
        changes = materialize(newest_versions(versions, _ANSWER_KEY))
        partial_aggs = self.parts.upsert(self._touched_parts(changes))
        progress = _merge_partial_aggregates(
            self.parts.read(partial_aggs.select("submission_id"))
        )
        self.output.upsert(progress, deleted=F.col("answers") == 0)
        # Merge answers last, so a replay can still find a reassigned answer's previous attempt.
        self.answers.merge(changes)

    def _touched_parts(self, changes: DataFrame) -> DataFrame:
        """Recompute the partial aggregates for the old and new keys of the changed answers."""
        affected_rows = latest = changes
        if self.answers.exists():
            stored = self.answers.versions(changes.select("block"))
            affected_rows = changes.unionByName(
                stored.join(changes, _ANSWER_KEY, "left_semi")
            )
            latest = newest_versions(changes.unionByName(stored), _ANSWER_KEY)
        affected_keys = (
            affected_rows.select(*_PARTIAL_AGGREGATE_KEY).dropna().distinct()
        )
        answer = F.when(
            F.col("id").isNotNull(), F.struct("submitted_at", "id", "question_id")
        )
        return (
            affected_keys.join(drop_tombstones(latest), _PARTIAL_AGGREGATE_KEY, "left")
            .groupBy(*_PARTIAL_AGGREGATE_KEY)
            .agg(
                F.count("id").alias("answers"),
                # The size of this set is bounded by the maximum number of answers per block.
                F.collect_set("question_id").alias("questions"),
                F.max(answer).alias("latest"),
            )
        )


def _merge_partial_aggregates(df: DataFrame) -> DataFrame:
    per_question = df.select(
        "*", F.posexplode_outer("questions").alias("place", "question_id")
    )
    totals = per_question.groupBy("submission_id").agg(
        F.sum(F.when(F.col("place") > 0, 0).otherwise(F.col("answers"))).alias(
            "answers"
        ),
        F.count_distinct("question_id").alias("questions_answered"),
        F.max("latest").alias("latest"),
    )
    return totals.selectExpr(
        "submission_id",
        "answers",
        "questions_answered",
        "latest.question_id AS last_question_id",
        "latest.submitted_at AS last_answer_at",
    )
