"""Incremental refresh of the stored fact tables.

For each fact table, a batch determines the *affected keys*, whose rows may have changed. Only those
rows are rebuilt and compared with the stored ones, and only partitions that differ are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.functions.times import date_id, utc_date
from gradelake.operators.frames import union_all
from gradelake.operators.merge import (
    DELETED_COL,
    merge_versions,
    drop_tombstones,
    get_latest_versions,
)
from gradelake.operators.pruning import pruned_semi_join
from gradelake.plans.gold import model
from gradelake.plans.gold.definitions import FACT_ANSWER, FACT_ATTEMPT, FACT_SESSION
from gradelake.schemas import ANSWERS, ATTEMPTS, SESSIONS, SourceTable
from gradelake.scratch import materialize
from gradelake.session import run_concurrently
from gradelake.sinks.catalog import Database, TableDefinition
from gradelake.sinks.keyed import KeyedTable
from gradelake.sinks.partitioned import Partition, PartitionMerge
from gradelake.sinks.quarantine import Quarantine
from gradelake.streaming.silver import SilverJob, SilverTable

# Reprocessing a row in silver does not by itself count as a change.
_DIFF_EXCLUDED_COLUMNS = ("data_processed_at",)


@dataclass(frozen=True)
class SilverChange:
    """Changes to a silver table since the fact tables were last refreshed.

    ``now`` is the current snapshot, ``ids`` has the ``id`` of every upserted or deleted row, and
    ``rows`` has the upserted rows. ``before`` is the previous snapshot, if available. It is used
    for partition pruning; without it all date partitions are scanned.
    """

    now: DataFrame
    ids: DataFrame
    rows: DataFrame
    before: DataFrame | None = None

    @classmethod
    def of(
        cls, now: DataFrame, changed_keys: DataFrame, before: DataFrame | None = None
    ) -> SilverChange:
        """Build the change set from a snapshot and the keys that were just merged into it."""
        ids = changed_keys.select("id")
        return cls(
            now, ids, materialize(pruned_semi_join(now, ids, spread_by=["id"])), before
        )

    @classmethod
    def from_log(
        cls, before: DataFrame, change_log: DataFrame, source: SourceTable
    ) -> SilverChange:
        """Build the change set by applying a bronze change log to a snapshot."""
        latest_versions = materialize(get_latest_versions(change_log, source))
        now = merge_versions(before, latest_versions, source.keys)
        return cls(
            now, latest_versions.select("id"), drop_tombstones(latest_versions), before
        )


def update_attempt_fact(
    fact: PartitionMerge, attempts: SilverChange, sessions: SilverChange
) -> DataFrame:
    """Merge only the rows that differ from a full rebuild into the fact table, and return them.

    The result has the new fact rows and an ``action``: insert, update or delete. An attempt is
    affected if it changed, or if its previous or current opening session changed.
    """
    fact.recover()
    partitions = _get_affected_partitions("start_time", [attempts, sessions])
    stored_attempts = fact.stored(partitions).selectExpr(
        "submission_id AS id", "session_id"
    )
    affected_dfs = (
        attempts.ids,
        pruned_semi_join(
            attempts.now,
            sessions.rows.select(*model.ATTEMPT_SESSION_JOIN_KEYS),
            spread_by=["id"],
        ),
        pruned_semi_join(
            stored_attempts, sessions.ids.toDF("session_id"), spread_by=["id"]
        ),
    )
    affected_keys = materialize(
        union_all(df.select("id") for df in affected_dfs).distinct()
    )
    affected_attempts = materialize(
        pruned_semi_join(attempts.now, affected_keys, spread_by=["id"])
    )
    opening_sessions = pruned_semi_join(
        sessions.now,
        affected_attempts.select(*model.ATTEMPT_SESSION_JOIN_KEYS),
        spread_by=["id"],
    )
    return _merge_differences(
        fact,
        affected_keys,
        model.fact_attempt(affected_attempts, opening_sessions),
        partitions,
    )


def update_answer_fact(
    fact: PartitionMerge, answers: SilverChange, attempts: SilverChange
) -> DataFrame:
    """Like :func:`update_attempt_fact`, for answers that changed or whose student or exam changed.

    An answer that arrives before its attempt thus has its student and exam backfilled later.
    """
    fact.recover()
    reassigned_attempt_ids = attempts.ids
    if attempts.before is not None:
        attempt_versions = (
            pruned_semi_join(attempts.before, attempts.ids, spread_by=["id"]),
            attempts.rows,
        )
        parent_attempts = union_all(
            df.select("id", "student_id", "test_id") for df in attempt_versions
        )
        unmatched = (
            parent_attempts.groupBy(*parent_attempts.columns)
            .count()
            .filter("count = 1")
        )
        reassigned_attempt_ids = materialize(unmatched.select("id"))
    # Unchanged answers are in both snapshots, but reading the new one may require a full merge.
    snapshot = answers.now if answers.before is None else answers.before
    reassigned_answers = pruned_semi_join(
        snapshot, reassigned_attempt_ids.toDF("submission_id"), spread_by=["id"]
    )
    indirectly_affected = reassigned_answers.join(answers.ids, "id", "left_anti")
    affected_answers = materialize(
        union_all([answers.rows, indirectly_affected]).dropDuplicates(["id"])
    )
    parent_attempts = pruned_semi_join(
        attempts.now,
        affected_answers.selectExpr("submission_id AS id"),
        spread_by=["id"],
    )
    affected_keys = answers.ids.union(affected_answers.select("id"))
    partitions = _get_affected_partitions("submitted_at", [answers], affected_answers)
    return _merge_differences(
        fact,
        affected_keys,
        model.fact_answer(affected_answers, parent_attempts),
        partitions,
    )


def update_session_fact(fact: PartitionMerge, sessions: SilverChange) -> DataFrame:
    """Like :func:`update_attempt_fact`, for the sessions that changed."""
    fact.recover()
    partitions = _get_affected_partitions("start_time", [sessions])
    return _merge_differences(
        fact, sessions.ids, model.fact_session(sessions.rows), partitions
    )


def _get_affected_partitions(
    timestamp_col: str, changes: Sequence[SilverChange], *extra_dfs: DataFrame
) -> list[Partition] | None:
    """Return the old and new partitions of changed rows, plus those of ``extra_dfs``; None if unknown."""
    if any(change.before is None for change in changes):
        return None
    previous_dfs = [
        pruned_semi_join(change.before, change.ids, spread_by=["id"])
        for change in changes
    ]
    dfs = [*previous_dfs, *(change.rows for change in changes), *extra_dfs]
    day = date_id(utc_date(timestamp_col)).cast("string").alias("day")
    return [
        row.day for row in union_all(df.select(day) for df in dfs).distinct().collect()
    ]


def _merge_differences(
    fact: PartitionMerge,
    affected_keys: DataFrame,
    new_df: DataFrame,
    partitions: list[Partition] | None,
) -> DataFrame:
    key = fact.table.definition.key
    columns = fact.table.definition.schema.names
    audit_cols = [name for name in columns if name in _DIFF_EXCLUDED_COLUMNS]
    payload = F.struct(*[name for name in columns if name not in (key, *audit_cols)])
    old_df = pruned_semi_join(
        fact.stored(partitions), affected_keys.toDF(key), spread_by=[key]
    )
    action = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    differences = materialize(
        old_df.select(key, payload.alias("old"))
        .join(new_df.select(key, *audit_cols, payload.alias("new")), key, "full")
        .filter("NOT old <=> new")
        .selectExpr(key, f"{action} AS action", "new.*", *audit_cols)
    )
    fact.apply(
        differences.withColumn(DELETED_COL, F.col("action") == "delete").drop("action"),
        partitions,
    )
    return differences


@dataclass(frozen=True)
class _FactSpec:
    """A fact table and its silver inputs, in the argument order of ``build`` and ``update``."""

    definition: TableDefinition
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    update: Callable[..., DataFrame]


_FACT_SPECS = (
    _FactSpec(
        FACT_ATTEMPT,
        (ATTEMPTS.name, SESSIONS.name),
        model.fact_attempt,
        update_attempt_fact,
    ),
    _FactSpec(
        FACT_ANSWER,
        (ANSWERS.name, ATTEMPTS.name),
        model.fact_answer,
        update_answer_fact,
    ),
    _FactSpec(FACT_SESSION, (SESSIONS.name,), model.fact_session, update_session_fact),
)


class FactJob(SilverJob):
    """A silver job that also refreshes each fact table for which it has all the inputs."""

    def __init__(
        self,
        tables: Sequence[SilverTable],
        quarantine: Quarantine | None,
        database: Database,
    ) -> None:
        super().__init__(tables, quarantine)
        stored_tables = {table.source.name: table.stored for table in tables}
        self._facts = [
            (spec, PartitionMerge(database.table(spec.definition)))
            for spec in _FACT_SPECS
            if set(spec.inputs) <= stored_tables.keys()
        ]
        if not self._facts:
            raise ValueError(
                f"No fact can be built from {sorted(stored_tables)} alone."
            )
        self._inputs = {
            name: stored_tables[name] for spec, _ in self._facts for name in spec.inputs
        }
        # No previous snapshots at first: the first batch may replay one already merged into silver.
        self._before: Mapping[str, DataFrame] = {}

    def apply(self, batch: DataFrame) -> None:
        spark, previous_snapshots, self._before = batch.sparkSession, self._before, {}
        merged = self.merge(batch)
        snapshots = {name: table.read() for name, table in self._inputs.items()}
        change_tasks = [
            partial(
                SilverChange.of,
                snapshots[name],
                merged[name],
                previous_snapshots.get(name),
            )
            for name in snapshots
        ]
        changes = dict(zip(snapshots, run_concurrently(spark, change_tasks)))

        def refresh_fact(spec: _FactSpec, target: PartitionMerge) -> None:
            if target.table.exists():
                spec.update(target, *[changes[name] for name in spec.inputs])
            else:
                target.table.replace(
                    spec.build(*[snapshots[name] for name in spec.inputs])
                )

        run_concurrently(spark, [partial(refresh_fact, *args) for args in self._facts])
        # Reading a keyed table returns a snapshot that later merges do not affect.
        self._before = {
            name: snapshots[name]
            for name, table in self._inputs.items()
            if isinstance(table, KeyedTable)
        }
