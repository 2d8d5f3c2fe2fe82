"""Upserts and deletes on a partitioned table that rewrite only the affected partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import quoted, text_literal
from gradelake.operators.joins import is_broadcastable
from gradelake.operators.merge import merge_versions, drop_tombstones
from gradelake.operators.pruning import pruned_semi_join, split_by_keys
from gradelake.sinks.catalog import CatalogTable
from gradelake.sinks.segments import SegmentedTable

# Partition values are strings so that they can hold dates outside Python's supported range.
Partition = str | None


class PartitionMerge:
    """Merges changes into ``table``.

    Spark overwrites partitions one at a time, so a crash midway could lose one. The new data is
    therefore fully staged first, which lets :meth:`recover` finish the overwrite. Each staged copy
    cleans up the previous one, so a job should reuse one instance for all its batches.
    """

    def __init__(self, table: CatalogTable) -> None:
        self.table = table
        self._key = table.definition.key
        self._column = table.definition.partition_column
        staging_path = f"{table.location}/_pending"
        self._pending = SegmentedTable(table.spark, staging_path, retention_seconds=0)

    def apply(
        self, changes_df: DataFrame, partitions: list[Partition] | None = None
    ) -> list[Partition]:
        """Merge ``changes_df`` and return the affected partitions.

        ``changes_df`` has the table's columns plus ``_deleted``, with one row per key. It is read
        several times. Existing rows are looked up in ``partitions``, or in all partitions if None.
        """
        self.recover()
        row_deltas = self._net_gains(changes_df, partitions)
        if not row_deltas:
            return []
        affected = list(row_deltas)
        emptied = self._emptied(row_deltas)
        self._swap_in(
            self._pending.replace(self._merged(self.stored(affected), changes_df)),
            affected,
        )
        for partition in emptied:
            self._overwrite_with_nothing(partition)
        return affected

    def recover(self) -> None:
        """Finish any partition overwrite that was interrupted in an earlier run."""
        if self._pending.exists() and not self._pending.read().isEmpty():
            self._swap_in(self._pending.read())

    def stored(self, partitions: list[Partition] | None) -> DataFrame:
        """Read the given partitions, or the whole table if ``partitions`` is None."""
        df = self.table.read()
        return df if partitions is None else df.filter(self.is_in(partitions))

    def is_in(self, partitions: list[Partition]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        name = quoted(self._column.name)
        values = ", ".join(map(self._literal, [None, *partitions]))
        return F.expr(
            f"if({name} IS NULL, {None in partitions}, ({name} IN ({values})) IS TRUE)"
        )

    def _literal(self, partition: Partition) -> str:
        return f"CAST({_to_sql_literal(partition)} AS {self._column.dataType.simpleString()})"

    def _merged(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge ``changes_df`` into ``existing_df`` and apply the table's write layout."""
        if is_broadcastable(existing_df):
            return self.table.laid_out(
                merge_versions(existing_df, changes_df, [self._key])
            )
        # Unchanged rows already have the right layout and need no shuffle.
        matched_df, unchanged_df = split_by_keys(
            existing_df, changes_df.select(self._key)
        )
        merged_df = self.table.laid_out(
            merge_versions(matched_df, changes_df, [self._key])
        )
        return merged_df.unionByName(unchanged_df)

    def _net_gains(
        self, changes_df: DataFrame, partitions: list[Partition] | None
    ) -> dict[Partition, int]:
        """Return the net change in row count for each affected partition."""
        matched_df = pruned_semi_join(
            self.stored(partitions), changes_df.select(self._key), spread_by=[self._key]
        )
        partition_col = F.col(self._column.name).cast("string").alias("partition")
        deltas_df = matched_df.select(partition_col, F.lit(-1).alias("gain")).union(
            drop_tombstones(changes_df).select(partition_col, F.lit(1))
        )
        return dict(deltas_df.groupBy("partition").agg(F.sum("gain")).collect())

    def _emptied(self, row_deltas: dict[Partition, int]) -> list[Partition]:
        """Return the partitions that the merge will leave empty."""
        existing_df = self.stored(
            [partition for partition, delta in row_deltas.items() if delta < 0]
        )
        row_counts = (
            existing_df.groupBy(F.col(self._column.name).cast("string"))
            .count()
            .collect()
        )
        return [
            partition
            for partition, count in row_counts
            if count == -row_deltas[partition]
        ]

    def _swap_in(
        self, staged_df: DataFrame, partitions: list[Partition] | None = None
    ) -> None:
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.table.location, mode="overwrite", partitionBy=self._column.name
        )
        spark, name = self.table.spark, self.table.name
        if partitions and spark.catalog.tableExists(name):
            partition_specs = " ".join(map(self._clause, partitions))
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
            spark.catalog.refreshTable(name)
        else:
            self.table.declare()
        self._pending.replace(staged_df.limit(0))

    def _clause(self, partition: Partition) -> str:
        return f"PARTITION ({quoted(self._column.name)} = {_to_sql_literal(partition)})"

    def _overwrite_with_nothing(self, partition: Partition) -> None:
        """Truncate a partition explicitly, since dynamic overwrite skips those with no new rows."""
        nulls = ", ".join("NULL" for _ in self.table.definition.columns[:-1])
        target = f"{self.table.name} {self._clause(partition)}"
        self.table.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")


def _to_sql_literal(partition: Partition) -> str:
    return "NULL" if partition is None else text_literal(partition)
