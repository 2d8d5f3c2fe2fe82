"""Merge change events into the current state of each row.

A *version* is a row with two metadata columns: ``_rank``, an integer array that orders the
versions of a key, and ``_deleted``. The version with the highest rank is kept. This rule is
associative, commutative and idempotent, so batching, arrival order and replays do not affect
the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import quoted
from gradelake.operators.changes import LOG_ORDER, parse_table_changes
from gradelake.operators.frames import last_per_key
from gradelake.schemas import PROCESSED_AT, SourceTable

RANK_COL = "_rank"
DELETED_COL = "_deleted"
CONTENT_RANK_COL = "_content_rank"
METADATA_COLS = (RANK_COL, DELETED_COL, CONTENT_RANK_COL)

# Identifies the source log when several are read together. The final tiebreaker: higher wins.
LOG_NUMBER_COL = "log_number"


def build_row_versions(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one version per change, ranked by log order, then ``LOG_NUMBER_COL`` or ingestion time.

    Changes with a null key column cannot identify a row and are dropped.
    """
    tiebreaker = (
        LOG_NUMBER_COL
        if LOG_NUMBER_COL in changes_df.columns
        else F.unix_micros("ingestion_timestamp")
    )
    rank = F.array(*LOG_ORDER, tiebreaker)
    versions = changes_df.select(
        "image.*", rank.alias(RANK_COL), (F.col("op") == "d").alias(DELETED_COL)
    )
    return versions.dropna(subset=list(keys))


def add_key_change_deletes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a delete of the old key for every update that changes a row's key."""
    old_key, new_key = (
        F.struct(*[F.col(image_col)[key] for key in keys])
        for image_col in ("before", "image")
    )
    is_key_change = (F.col("op") == "u") & (old_key != new_key)
    exploded_df = changes_df.withColumn(
        "_leaves", F.explode(F.sequence(F.lit(0), is_key_change.cast("int")))
    )
    delete_exprs = {
        "op": "if(_leaves = 1, 'd', op)",
        "image": "if(_leaves = 1, before, image)",
    }
    return exploded_df.withColumns(
        {name: F.expr(sql) for name, sql in delete_exprs.items()}
    ).drop("_leaves")


def to_seed_versions(df: DataFrame) -> DataFrame:
    """Convert rows to versions with the lowest rank, so that any change supersedes them."""
    return df.withColumns(
        {RANK_COL: F.array().cast("array<bigint>"), DELETED_COL: F.lit(False)}
    )


def commit_time_ms() -> Column:
    """Return the source change's ``ts_ms`` for a version built by :func:`build_row_versions`."""
    return F.get(RANK_COL, 0)


def newest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version per key, keeping tombstones to supersede late-arriving changes."""
    return last_per_key(versions, keys, [RANK_COL])


def get_latest_versions(log_df: DataFrame, source: SourceTable) -> DataFrame:
    """Return the latest version of each ``source`` row in a bronze log, with its processing time."""
    latest_df = newest_versions(
        build_row_versions(parse_table_changes(log_df, source), source.keys),
        source.keys,
    )
    return latest_df.withColumn(PROCESSED_AT, F.current_timestamp())


def newest_keeping_content(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`newest_versions`, but deleted rows keep their last known values.

    A delete's image may contain only the id, so it is used only when no other values are known.
    """
    content_rank = F.concat(F.array((~F.col(DELETED_COL)).cast("long")), RANK_COL)
    if CONTENT_RANK_COL in versions.columns:
        content_rank = F.coalesce(CONTENT_RANK_COL, content_rank)
    value_cols = [
        quoted(name) for name in versions.columns if name not in (*keys, *METADATA_COLS)
    ]
    return (
        versions.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*value_cols), content_rank).alias("_content"),
            F.max(RANK_COL).alias(RANK_COL),
            F.max_by(DELETED_COL, RANK_COL).alias(DELETED_COL),
            F.max(content_rank).alias(CONTENT_RANK_COL),
        )
        .select(*keys, "_content.*", *METADATA_COLS)
    )


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Drop deleted rows and metadata columns from the latest versions."""
    return versions.filter(~F.col(DELETED_COL)).drop(*METADATA_COLS)


def merge_versions(
    target_df: DataFrame, latest_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes in ``latest_df`` (one version per key) to ``target_df``.

    Columns missing from either side are filled with null. ``latest_df`` is read twice.
    """
    unchanged_df = target_df.join(latest_df.select(*keys), list(keys), "left_anti")
    return unchanged_df.unionByName(
        drop_tombstones(latest_df), allowMissingColumns=True
    )


def compute_merge_metrics(
    target_df: DataFrame, latest_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of counts for merging ``latest_df`` (one version per key) into ``target_df``."""
    target_keys_df = target_df.select(*keys, F.lit(True).alias("_stored"))
    joined_df = target_keys_df.join(
        latest_df.select(*keys, DELETED_COL), list(keys), "full"
    )
    return joined_df.selectExpr(
        "count(_stored) AS rows_before",
        f"count_if(_stored IS NULL AND NOT {DELETED_COL}) AS inserted",
        f"count_if(_stored AND NOT {DELETED_COL}) AS replaced",
        f"count_if(_stored AND {DELETED_COL}) AS deleted",
    )
