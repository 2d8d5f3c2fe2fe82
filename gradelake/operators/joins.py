"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_HOT_KEYS_PER_PARTITION = 2
_SALTS_PER_PARTITION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` without running a job. Unknown sizes count as very large."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether all that ``rows`` reads is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_input_bytes(rows) <= threshold


class HotKeys:
    """The most frequent keys of a table, estimated lazily from a sample.

    The estimate only affects partitioning, never query results.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = rows
        self._keys = keys

    @cached_property
    def hashes(self) -> list[int]:
        """Return the ``xxhash64`` of each key that would fill half an average shuffle partition.

        The number of such keys is at most twice the number of partitions.
        """
        max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(
            self._rows.sparkSession
        )
        hashes_df = self._rows.select(F.xxhash64(*self._keys).alias("hash"))
        sample_df = hashes_df.sample(_SAMPLE_FRACTION, seed=0)
        counts_df = (
            sample_df.rollup("hash")
            .count()
            .orderBy(F.desc("count"))
            .limit(max_hot_keys + 1)
        )
        counts_by_hash = dict(counts_df.collect())
        min_count = max(_MIN_SAMPLED_ROWS, counts_by_hash.pop(None, 0) / max_hot_keys)
        return [
            key_hash for key_hash, count in counts_by_hash.items() if count >= min_count
        ]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key or is only used as a filter.

    The lookup is broadcast if it passes :func:`is_broadcastable`. Otherwise, rows with hot keys
    are salted with a hash of the ``spread_by`` columns, which should distinguish rows within a
    key, and only the lookup rows for hot keys are replicated per salt. The salt is
    deterministic, so retried tasks send rows to the same partitions.

    Pass ``hot`` to sample a cheaper table than ``rows`` or to reuse a sample across joins. Join
    keys that include all ``spread_by`` columns are unique and need no salting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}.")
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys).distinct()
    hot_hashes = (
        [] if set(spread_by) <= set(keys) else (hot or HotKeys(rows, keys)).hashes
    )
    if not hot_hashes:
        return rows.join(lookup, list(keys), how)

    # Equal values of different types hash differently, so cast both sides to the same type.
    typed_keys = [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    salts_per_hot_key = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    num_salts = (
        F.when(F.xxhash64(*typed_keys).isin(hot_hashes), salts_per_hot_key)
        .otherwise(1)
        .cast("long")
    )
    salted_df = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
