"""Partitioning of texts into shards small enough for one task to process in memory."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 6 << 20
_BYTES_PER_ROW = 64
_BAND_LIMITS = (1 << 14, 1 << 18)


def with_shards(
    df: DataFrame, row_bytes: Column, row_hash: Column, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``shard`` column added, and the number of shards.

    Shards are assigned from ``row_bytes`` and ``row_hash``, so they are deterministic across passes
    and retries. Long and short texts are sharded separately to even out the work within a shard.
    """
    row_bytes = F.coalesce(row_bytes, F.lit(0)) + _BYTES_PER_ROW
    band = sum((row_bytes > limit).cast("int") for limit in _BAND_LIMITS)
    band_ids = range(len(_BAND_LIMITS) + 1)
    band_bytes = df.agg(
        *[F.sum(F.when(band == band_id, row_bytes)) for band_id in band_ids]
    ).first()
    shard_counts = [max(1, -(-(total or 0) // shard_bytes)) for total in band_bytes]
    *offsets, n_shards = accumulate(shard_counts, initial=0)
    return (
        df.withColumn(
            "shard", F.lit(offsets)[band] + F.pmod(row_hash, F.lit(shard_counts)[band])
        ),
        n_shards,
    )
