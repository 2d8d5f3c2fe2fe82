"""Merge-on-read upserts and deletes on plain Parquet, using a base segment plus change segments.

A merge writes only the batch's row versions, so its cost does not depend on the table size.
Readers merge the base with the changes. Segments of similar size are periodically compacted,
which keeps the segment count logarithmic.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.functions.columns import quoted
from gradelake.operators.frames import union_all
from gradelake.operators.joins import estimate_input_bytes, is_broadcastable
from gradelake.operators.merge import (
    DELETED_COL,
    RANK_COL,
    to_seed_versions,
    newest_versions,
    drop_tombstones,
)
from gradelake.operators.pruning import pruned_semi_join, split_by_keys
from gradelake.sinks.segments import Segment, SegmentedTable

log = logging.getLogger(__name__)

CombineFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

# The newest segments are compacted once this many of them are of similar size.
COMPACTION_THRESHOLD = 6


class KeyedTable(SegmentedTable):
    """A stored table with one row per key. Keys must not be null.

    ``combine`` reduces the versions of each key to one; see :mod:`gradelake.operators.merge`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: CombineFunction = newest_versions,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self._combine = combine

    def seed(self, snapshot_df: DataFrame) -> None:
        """Create the table from a snapshot unless it exists. Later versions supersede its rows."""
        if not self.exists():
            self._write(self._sorted(to_seed_versions(snapshot_df)))

    def merge(self, versions_df: DataFrame) -> DataFrame:
        """Reduce ``versions_df`` to one version per key, then write and return the result.

        On equal ranks the version written first takes precedence, so replays are idempotent.
        New columns are added to the table schema and are null in existing rows.
        """
        rank = F.array_append(RANK_COL, F.lit(-self._next_number()))
        return self._add(
            self._combine(versions_df.withColumn(RANK_COL, rank), self.keys)
        )

    def upsert(self, df: DataFrame, deleted: Column | None = None) -> DataFrame:
        """Upsert ``df``, which must have one row per key, superseding earlier upserts.

        Rows where ``deleted`` is true delete their key. Use this for tables whose rows have no
        version ordering. Merges and upserts cannot be mixed on the same table.
        """
        rank = F.array(F.lit(self._next_number()).cast("long"))
        is_deleted = F.lit(False) if deleted is None else deleted
        return self._add(df.withColumns({RANK_COL: rank, DELETED_COL: is_deleted}))

    def upsert_differences(
        self, df: DataFrame, keys_df: DataFrame | None = None
    ) -> None:
        """Make ``read(keys_df)`` equal ``df`` by writing only inserted, updated or deleted rows."""
        if not self.exists():
            self.upsert(df)
            return
        values = F.struct(
            *[quoted(name) for name in df.columns if name not in self.keys]
        )
        existing_df = self.read(keys_df).select(*self.keys, values.alias("_old"))
        joined_df = df.select(*self.keys, values.alias("_new")).join(
            existing_df, self.keys, "full"
        )
        is_deleted = F.isnull("_new").alias(DELETED_COL)
        changes_df = joined_df.filter("NOT _old <=> _new").select(
            *self.keys, "_new.*", is_deleted
        )
        self.upsert(changes_df, deleted=F.col(DELETED_COL))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows; see :meth:`versions` for ``keys_df``."""
        return drop_tombstones(self.versions(keys_df))

    def versions(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current version of each key, including tombstones.

        ``keys_df`` restricts the read to matching keys; its columns must be a prefix of the key.
        Segments are sorted by key, so Parquet statistics can then skip most of the table.
        """
        segments = self._existing_segments()
        if keys_df is None:
            return self._reconcile(segments)
        if keys_df.columns != self.keys[: len(keys_df.columns)]:
            raise ValueError(
                f"{keys_df.columns} are not the first of the keys {self.keys}."
            )
        matched_df = pruned_semi_join(
            self._scan(segments), keys_df, spread_by=self.keys
        )
        return matched_df if len(segments) == 1 else self._combined(matched_df)

    def versions_since_seed(self) -> DataFrame:
        """Return the current version of every merged or upserted key, including tombstones."""
        return self._combined(
            self._scan(self._existing_segments()).filter(F.size(RANK_COL) > 0)
        )

    def compact(self) -> None:
        """Compact all changes into the base segment, so that a read is a plain scan."""
        segments = self.segments()
        if len(segments) > 1:
            self._fold(segments)

    def _add(self, versions_df: DataFrame) -> DataFrame:
        self._refuse_changed_types(versions_df)
        written_df = self._write(self._sorted(versions_df))
        self._fold_newest()
        return written_df

    def _refuse_changed_types(self, versions_df: DataFrame) -> None:
        segments = self.segments()
        incoming_types = dict(versions_df.dtypes)
        for name, stored_type in self._scan(segments).dtypes if segments else []:
            if incoming_types.get(name, stored_type) != stored_type:
                raise TypeError(
                    f"{name} is stored as {stored_type}, and cannot become {incoming_types[name]}."
                )

    def _reconcile(self, segments: Sequence[Segment]) -> DataFrame:
        versions_df = self._scan(segments)
        if len(segments) == 1:
            return versions_df
        if is_broadcastable(versions_df):
            return self._combined(versions_df)
        # For a large base segment, shuffle only the rows whose keys may have changed.
        base_df = self._scan(segments[:1])
        changes_df = self._scan(segments[1:])
        affected_df, unaffected_df = split_by_keys(
            base_df, changes_df.select(*self.keys)
        )
        return union_all(
            [self._combined(union_all([affected_df, changes_df])), unaffected_df]
        )

    def _combined(self, versions_df: DataFrame) -> DataFrame:
        return self._combine(versions_df, self.keys).select(
            *map(quoted, versions_df.columns)
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.keys)

    def _fold(self, segments: Sequence[Segment]) -> None:
        log.info("Folding %d segments of %s.", len(segments), self.path)
        merged_df = self._reconcile(segments)
        if not is_broadcastable(merged_df):
            merged_df = merged_df.repartitionByRange(*self.keys)
        self._write(self._sorted(merged_df), segments)

    def _fold_newest(self) -> None:
        """Run size-tiered compaction on the newest segments.

        Older segments are included while each is at most twice the total size of those after it.
        """
        segments = self.segments()
        if len(segments) < COMPACTION_THRESHOLD:
            return
        sizes = {
            segment: estimate_input_bytes(self._scan([segment])) for segment in segments
        }
        candidates = [segments.pop()]
        while segments and sizes[segments[-1]] <= 2 * sum(
            sizes[segment] for segment in candidates
        ):
            candidates.insert(0, segments.pop())
        if len(candidates) >= COMPACTION_THRESHOLD:
            self._fold(candidates)
