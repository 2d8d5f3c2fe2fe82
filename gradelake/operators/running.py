"""Skew-resistant window functions over ordered groups of any size.

A Spark window sorts each group in one task. This module splits large groups into ordered
slices at boundaries sampled from the data. Windows run within each slice, and a one-row summary
per slice propagates values across the boundaries. The result is identical to a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradelake.functions.columns import ColumnOrName, as_column
from gradelake.operators.joins import is_broadcastable, get_shuffle_partitions
from gradelake.scratch import materialize

MAX_SLICES = 1 << 16
_SLICES_PER_PARTITION = 16


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed per slice and then merged.

    ``over`` evaluates it over a window of rows or slice summaries. ``summarize`` reduces a
    slice's values and positions to a summary. ``merge`` combines the result within a slice
    with the result over the summaries, which is null for a group that was not split.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _group_aggregate(
    agg_func: Callable[[Column], Column], value: ColumnOrName
) -> WindowAggregate:
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowAggregate(
        as_column(value),
        over=lambda col, window: agg_func(col).over(window.rowsBetween(*full_frame)),
        summarize=lambda col, _: agg_func(col),
        merge=lambda within_slice, across_slices: F.coalesce(
            across_slices, within_slice
        ),
    )


def previous_row(*columns: ColumnOrName) -> WindowAggregate:
    """Return a struct of ``columns`` from the previous row, or null on a group's first row."""
    return WindowAggregate(
        F.struct(*columns),
        lambda col, window: F.lag(col).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: ColumnOrName) -> WindowAggregate:
    """Return a struct of ``columns`` from the next row, or null on a group's last row."""
    return WindowAggregate(
        F.struct(*columns),
        lambda col, window: F.lead(col).over(window),
        F.min_by,
        F.coalesce,
    )


def sum_before(value: ColumnOrName) -> WindowAggregate:
    """Return the running sum over the group's preceding rows, or 0 if there are none."""
    return WindowAggregate(
        as_column(value),
        over=lambda col, window: F.coalesce(
            F.sum(col).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summarize=lambda col, _: F.sum(col),
        merge=lambda within_slice, across_slices: within_slice
        + F.coalesce(across_slices, F.lit(0)),
    )


def max_before(value: ColumnOrName) -> WindowAggregate:
    """Return the running maximum over the group's preceding rows, or null if there are none."""
    return WindowAggregate(
        as_column(value),
        over=lambda col, window: F.max(col).over(_preceding_rows_frame(window)),
        summarize=lambda col, _: F.max(col),
        merge=F.greatest,
    )


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """Return the sum over the whole group."""
    return _group_aggregate(F.sum, value)


def group_max(value: ColumnOrName) -> WindowAggregate:
    """Return the maximum over the whole group."""
    return _group_aggregate(F.max, value)


def with_window_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``group_by`` and sorted by ``order_by``.

    The sort is ascending with nulls first, and ``order_by`` must be unique within a group. Input
    that fits in one task uses a plain window; larger input is materialized and sliced.
    """
    if not is_broadcastable(rows):
        rows = materialize(rows)
    if is_broadcastable(rows):
        result = _aggregate_over_window(
            rows, Window.partitionBy(*group_by).orderBy(*order_by), aggregates
        )
    else:
        # Null struct fields compare as equal, which makes joins on the group key null-safe.
        keyed = rows.withColumns(
            {"_group": F.struct(*group_by), "_position": F.struct(*order_by)}
        )
        result = _aggregate_over_slices(
            _with_slices(keyed), group_by, order_by, aggregates
        )
    return result.select(*rows.columns, *aggregates)


def with_rank_in_array(
    rows: DataFrame, name: str, value: str, points: str, max_length: int
) -> DataFrame:
    """Replace the sorted array ``points`` with ``name``, the number of elements <= ``value``.

    Uses a binary search over arrays of up to ``max_length`` elements, unrolled so that it stays
    within whole-stage codegen. A null array or value gives 0.
    """
    rows = rows.withColumn(name, F.lit(0))
    for power in reversed(range(max_length.bit_length())):
        probe_index = f"{name} + {1 << power}"
        rank_expr = f"if(try_element_at({points}, {probe_index}) <= {value}, {probe_index}, {name})"
        rows = rows.withColumn(name, F.expr(rank_expr))
    # The explode blocks pushdown of filters on the rank, which would triple in size at each step.
    return rows.drop(points).withColumn(name, F.explode(F.array(name)))


def _aggregate_over_window(
    rows: DataFrame, window: WindowSpec, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    return rows.withColumns(
        {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
    )


def _with_slices(rows: DataFrame) -> DataFrame:
    """Add ``_slice``, the ordered slice index per group, and ``_is_cut``, true for split groups."""
    num_slices = min(
        MAX_SLICES, _SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    )
    stride = -(-rows.count() // num_slices) or 1
    # Any set of boundaries gives the same result. The limit only caps the broadcast size.
    max_boundaries = 2 * num_slices - 1
    boundaries = materialize(
        rows.select("_group", "_position")
        .filter(F.pmod(F.xxhash64("_group", "_position"), F.lit(stride)) == 0)
        .orderBy("_group", "_position")
        .limit(max_boundaries)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )
    with_boundaries = rows.join(F.broadcast(boundaries), "_group", "left")
    flagged = with_boundaries.withColumn("_is_cut", F.isnotnull("_cuts"))
    return with_rank_in_array(flagged, "_slice", "_position", "_cuts", max_boundaries)


def _aggregate_over_slices(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Evaluate the aggregates per slice, then merge in the results of the group's other slices."""
    position = F.col("_position")
    summaries = (
        rows.filter("_is_cut")
        .groupBy("_group", "_slice")
        .agg(
            *[
                agg.summarize(agg.value, position).alias(name)
                for name, agg in aggregates.items()
            ]
        )
    )
    # There are at most two summaries per boundary, which bounds this window and the broadcast.
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    across_slices = summaries.select(
        "_group",
        "_slice",
        *[
            agg.over(F.col(name), summary_window).alias(f"_across_{name}")
            for name, agg in aggregates.items()
        ],
    )
    return (
        _aggregate_over_window(
            rows, Window.partitionBy(*group_by, "_slice").orderBy(*order_by), aggregates
        )
        .withColumn("_group", F.struct(*group_by))
        .join(F.broadcast(across_slices), ["_group", "_slice"], "left")
        .withColumns(
            {
                name: agg.merge(F.col(name), F.col(f"_across_{name}"))
                for name, agg in aggregates.items()
            }
        )
    )
