"""Silver tables: the current state of the application's tables, merged from bronze."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.functions.columns import quoted
from gradelake.operators.changes import classify
from gradelake.operators.evolution import (
    UNDECLARED_FIELDS_COL,
    extract_undeclared_fields,
    promote_undeclared_fields,
)
from gradelake.operators.merge import (
    METADATA_COLS,
    DELETED_COL,
    newest_keeping_content,
    newest_versions,
    build_row_versions,
    add_key_change_deletes,
)
from gradelake.operators.quality import broken_rules
from gradelake.operators.topics import filter_by_tables
from gradelake.schemas import BRONZE_SCHEMA, PROCESSED_AT, SourceTable
from gradelake.session import run_concurrently
from gradelake.sinks.keyed import KeyedTable
from gradelake.sinks.quarantine import Quarantine
from gradelake.sinks.transactional import TransactionalTable
from gradelake.streaming.job import StreamJob, read_once

BROKEN_RULE = "broken_rule"


class SilverTable:
    """The current state of one source table, from the latest valid change per key in log order.

    If ``source`` declares fields missing from the stored table, the next batch adds them. With
    ``evolve``, undeclared fields found in the changes are also kept, at the cost of extra parsing.
    ``rules`` are named SQL predicates; an upsert whose row image matches any of them is rejected.
    """

    _combine = staticmethod(newest_versions)

    def __init__(
        self,
        source: SourceTable,
        target: KeyedTable | TransactionalTable,
        evolve: bool = False,
        rules: Mapping[str, str] | None = None,
    ) -> None:
        self.source = source
        self.stored = target
        self.evolve = evolve
        self.rules = dict(sorted((rules or {}).items()))

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        source: SourceTable,
        folder: str,
        evolve: bool = False,
        rules: Mapping[str, str] | None = None,
    ) -> SilverTable:
        """Return a silver table backed by Parquet files in ``<folder>/<name>``."""
        target = KeyedTable(spark, f"{folder}/{source.name}", source.keys, cls._combine)
        return cls(source, target, evolve, rules)

    def exists(self) -> bool:
        return self.stored.exists()

    def read(self) -> DataFrame:
        return promote_undeclared_fields(self.stored.read())

    def seed(self, snapshot: DataFrame) -> None:
        """Initialize a missing table from ``snapshot``. Any change supersedes a snapshot row."""
        self.stored.seed(snapshot)

    def apply(self, bronze_df: DataFrame) -> DataFrame:
        """Merge this table's changes, creating the table if needed, and return the row versions."""
        return self.merge(self.classify(bronze_df))

    def classify(self, bronze_df: DataFrame) -> DataFrame:
        """Parse this table's messages and set a rejection ``reason`` on those not to be merged."""
        messages = classify(filter_by_tables(bronze_df, self.source), self.source.image)
        reasons = [F.col("reason"), F.when(~self._names_a_row(), "missing_key")]
        if self.evolve:
            messages = messages.withColumn(
                UNDECLARED_FIELDS_COL, extract_undeclared_fields(self.source)
            )
            reasons.append(F.when(F.isnull(UNDECLARED_FIELDS_COL), "oversized"))
        if self.rules:
            flattened = messages.select(F.struct("*").alias("_message"), "image.*")
            should_validate = F.expr("_message.reason IS NULL AND _message.op != 'd'")
            violations = F.when(should_validate, broken_rules(self.rules)).alias(
                "broken_rules"
            )
            messages = flattened.select("_message.*", violations)
            reasons.append(F.when(F.size("broken_rules") > 0, BROKEN_RULE))
        return messages.withColumn("reason", F.coalesce(*reasons))

    def merge(self, classified: DataFrame) -> DataFrame:
        """Merge the messages with no rejection ``reason`` and return their row versions."""
        changes = classified.filter("reason IS NULL")
        if self.source.has_natural_key:
            changes = add_key_change_deletes(changes, self.source.keys)
        if self.evolve:
            changes = changes.withColumn(
                "image", F.struct("image.*", UNDECLARED_FIELDS_COL)
            )
        versions = build_row_versions(changes, self.source.keys)
        return self.stored.merge(
            versions.withColumn(PROCESSED_AT, F.current_timestamp())
        )

    def _names_a_row(self) -> Column:
        """Check that no key column is null. An update that nulls out a natural key also passes."""
        has_key, had_key = (
            F.expr(
                " AND ".join(
                    f"{image_col}.{quoted(key)} IS NOT NULL" for key in self.source.keys
                )
            )
            for image_col in ("image", "before")
        )
        return (
            has_key | (had_key & (F.col("op") == "u"))
            if self.source.has_natural_key
            else has_key
        )


class SoftDeleteTable(SilverTable):
    """A silver table in which a deleted row keeps its last values, flagged by ``is_deleted``."""

    _combine = staticmethod(newest_keeping_content)

    def read(self) -> DataFrame:
        flagged = self.stored.versions().withColumn("is_deleted", F.col(DELETED_COL))
        return promote_undeclared_fields(flagged.drop(*METADATA_COLS))


class SilverJob(StreamJob):
    """Maintains silver tables from one bronze stream. The first table is the job's output.

    With a ``quarantine``, every non-tombstone message on the tables' topics is either merged or
    quarantined, since both use the same classification. Without one, rejected messages are skipped.
    """

    def __init__(
        self, tables: Sequence[SilverTable], quarantine: Quarantine | None = None
    ) -> None:
        self.tables = tables
        self.quarantine = quarantine
        self.output = tables[0]
        self.sources = [table.source for table in tables]
        if quarantine:
            self.columns = BRONZE_SCHEMA.names

    def seed(self, load_snapshot: Callable[[str], DataFrame]) -> None:
        missing = [table for table in self.tables if not table.exists()]
        actions = [
            partial(table.seed, load_snapshot(table.source.name)) for table in missing
        ]
        run_concurrently(self.output.stored.spark, actions)

    def apply(self, batch: DataFrame) -> None:
        self.merge(batch)

    def merge(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Merge into all tables concurrently and return the written row versions by table name."""
        is_reused = self.quarantine or len(self.tables) > 1
        with read_once(batch) if is_reused else nullcontext(batch) as bronze_df:
            classified = {table: table.classify(bronze_df) for table in self.tables}
            actions = [
                partial(table.merge, messages) for table, messages in classified.items()
            ]
            if self.quarantine:
                actions.append(partial(self.quarantine.admit, *classified.values()))
            results = run_concurrently(batch.sparkSession, actions)
        return {
            table.source.name: versions for table, versions in zip(self.tables, results)
        }
