"""File layout optimizations for faster reads: Z-order clustering and compaction."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import quoted
from gradelake.operators.running import with_rank_in_array
from gradelake.sinks.segments import SegmentedTable

log = logging.getLogger(__name__)

ROWS_PER_FILE = 500_000
_SAMPLES_PER_BUCKET = 32
_MAX_BITS = 12


def write_z_ordered(
    df: DataFrame, path: str, columns: Sequence[str], num_files: int, row_id: str
) -> DataFrame:
    """Write a new Z-ordered table of at most ``num_files`` files and read it back."""
    repartition_by_z_order(df, columns, num_files, row_id).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_by_z_order(
    df: DataFrame,
    columns: Sequence[str],
    num_files: int,
    row_id: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Repartition ``df`` into at most ``num_files`` partitions, Z-ordered by ``columns``.

    Each column is ranked against sampled quantiles, so skew and gaps in its values do not
    matter. Interleaving the bits of the ranks gives a Z-value that preserves locality in every
    column, and rows are range-partitioned evenly on it. The unique ``row_id`` breaks ties so that
    equal rows can span several partitions. ``partition_cols`` are the table's partition columns.
    """
    bits = min(
        _MAX_BITS,
        62 // len(columns),
        math.ceil(math.log2(num_files) / len(columns)) + 5,
    )
    num_buckets, row_count = 1 << bits, df.count()
    ranked_df = df
    for i, name in enumerate(columns):
        ranked_df = ranked_df.withColumn(
            "_cuts", _estimate_quantiles(df, name, row_id, num_buckets, row_count)
        )
        ranked_df = with_rank_in_array(
            ranked_df, f"_rank{i}", quoted(name), "_cuts", num_buckets - 1
        )
    z_value_sql = " | ".join(
        f"shiftleft(bigint(getbit(_rank{i}, {bit})), {bit * len(columns) + i})"
        for bit in range(bits)
        for i in range(len(columns))
    )
    z_value_df = ranked_df.select(*df.columns, F.expr(z_value_sql).alias("_curve"))
    clustered_df = z_value_df.repartitionByRange(num_files, "_curve", row_id)
    return clustered_df.sortWithinPartitions(*partition_cols, "_curve").drop("_curve")


def _estimate_quantiles(
    df: DataFrame, col_name: str, row_id: str, num_buckets: int, row_count: int
) -> Column:
    """Return an array of ``num_buckets - 1`` quantiles from a bounded sample of a column."""
    sample_size = num_buckets * _SAMPLES_PER_BUCKET
    row_hash = F.xxhash64(row_id)
    sample_df = (
        df.filter(F.pmod(row_hash, F.lit(max(1, row_count // sample_size))) == 0)
        .orderBy(row_hash)
        .limit(sample_size)
    )
    values_df = sample_df.agg(F.sort_array(F.collect_list(col_name)).alias("sorted"))
    quantiles_sql = f"transform(sequence(1L, {num_buckets - 1}), n -> get(sorted, n * size(sorted) div {num_buckets}))"
    return values_df.selectExpr(quantiles_sql).scalar()


@dataclass(frozen=True)
class CompactionResult:
    """Row and file counts reported by :func:`compact`."""

    rows: int
    files_before: int
    files_after: int


def compact(
    source_df: DataFrame, target: SegmentedTable, rows_per_file: int = ROWS_PER_FILE
) -> CompactionResult:
    """Rewrite ``source_df`` into ``target`` in files of at most ``rows_per_file`` rows.

    Coalesces to one task per required file, avoiding a shuffle. Each task leaves at most one
    file partly filled, so the output has at most twice the minimum number of files. The source
    is not modified, and the target is replaced only once the write is complete.
    """
    row_count = source_df.count()
    files_before = len(source_df.inputFiles())
    num_partitions = max(1, math.ceil(row_count / rows_per_file))
    compacted_df = target.replace(
        source_df.coalesce(num_partitions), maxRecordsPerFile=rows_per_file
    )
    result = CompactionResult(row_count, files_before, len(compacted_df.inputFiles()))
    log.info(
        "Compacted %d rows from %d files into %d.",
        row_count,
        files_before,
        result.files_after,
    )
    return result
