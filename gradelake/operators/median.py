"""Exact median for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.operators.running import group_sum, sum_before, with_window_aggregates


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median, ignoring nulls and averaging the middle two for even counts.

    Uses the cumulative counts of a histogram, because Spark's ``median`` holds all distinct
    values of a group in the memory of a single task.
    """
    histogram_df = (
        df.dropna(subset=[value_col])
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_n"))
    )
    cumulative_df = with_window_aggregates(
        histogram_df,
        group_cols,
        [value_col],
        _below=sum_before("_n"),
        _all=group_sum("_n"),
    )
    middle_df = cumulative_df.filter("2 * _below <= _all AND 2 * (_below + _n) >= _all")
    return middle_df.groupBy(*group_cols).agg(F.avg(value_col).alias(output_col))
