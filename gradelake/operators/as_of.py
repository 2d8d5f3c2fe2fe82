"""Point-in-time join to a history table whose validity intervals may overlap or have gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.operators.frames import union_all
from gradelake.operators.joins import is_broadcastable, join_lookup
from gradelake.operators.running import sum_before, with_window_aggregates
from gradelake.scratch import materialize

_OPENS, _CLOSES, _ASKS = range(3)
_END_OF_TIME = 2**63 - 1


def join_as_of(
    df: DataFrame, history: DataFrame, key: str, row_id: str, time_col: str
) -> DataFrame:
    """Left-join each row to the version of ``key`` that was valid at its ``time_col``.

    A version is valid from ``start_date`` until ``end_date``, which must be later or null. If
    several match, the one with the latest ``start_date`` is used. ``row_id`` must be unique.

    Joining every row to every version would be quadratic for a hot key. Instead, each key's
    interval boundaries are numbered and every version is indexed under the few aligned blocks of
    numbers that it covers, as in a segment tree. Each row then probes one block per level.
    """
    events = _build_event_timeline(df, history, key, row_id, time_col)
    queries = events.filter(f"kind = {_ASKS} AND step > 0").selectExpr(
        key, row_id, "step", "explode(sequence(0, length(bin(step)) - 1)) AS level"
    )
    probes = queries.selectExpr(
        key, row_id, "level", "shiftright(step, level) AS block"
    )
    matched_versions = (
        join_lookup(
            probes,
            _latest_version_per_block(events, key),
            [key, "level", "block"],
            spread_by=[row_id],
        )
        .groupBy(row_id)
        .agg(F.max_by("version", "version.start_date").alias("_version"))
    )
    return df.join(matched_versions, row_id, "left").select(*df.columns, "_version.*")


def _build_event_timeline(
    df: DataFrame, history: DataFrame, key: str, row_id: str, time_col: str
) -> DataFrame:
    """Merge interval boundaries and rows into a timeline per key; ``step`` counts prior boundaries."""
    version = F.struct(*[name for name in history.columns if name != key]).alias(
        "version"
    )
    boundaries = F.expr(
        f"""inline(array(
            struct(unix_micros(start_date) AS at, {_OPENS} AS kind),
            struct(coalesce(unix_micros(end_date), {_END_OF_TIME}) AS at, {_CLOSES} AS kind)))"""
    )
    intervals = history.filter("end_date IS NULL OR end_date > start_date")
    queries = df.dropna(subset=[key, time_col])
    events = union_all(
        [
            intervals.select(key, "start_date", version, boundaries),
            queries.select(
                key,
                row_id,
                F.unix_micros(time_col).alias("at"),
                F.lit(_ASKS).alias("kind"),
            ),
        ]
    )
    is_boundary = (F.col("kind") != _ASKS).cast("int")
    sort_keys = ["at", "kind", "start_date", row_id]
    timeline = with_window_aggregates(
        events, [key], sort_keys, step=sum_before(is_boundary)
    )
    return timeline if is_broadcastable(timeline) else materialize(timeline)


def _latest_version_per_block(events: DataFrame, key: str) -> DataFrame:
    """Return the latest version indexed under each block of ``2 ** level`` steps.

    A version covers the steps in ``[low, high)``. Indexing it under the first and last fully
    contained block at every level covers exactly that range.
    """
    versions = (
        events.filter(f"kind != {_ASKS}")
        .groupBy(key, "version")
        .agg((F.min("step") + 1).alias("low"), (F.max("step") + 1).alias("high"))
    )
    return (
        versions.selectExpr(
            "*", "explode(sequence(0, length(bin(high - low)) - 1)) AS level"
        )
        .withColumn("first", F.expr("shiftright(low - 1, level) + 1"))
        .withColumn("last", F.expr("shiftright(high, level) - 1"))
        .filter("first <= last")
        .withColumn("block", F.explode(F.array("first", "last")))
        .groupBy(key, "level", "block")
        .agg(F.max_by("version", "version.start_date").alias("version"))
    )
