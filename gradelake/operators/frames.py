"""General DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradelake.functions.columns import ColumnOrName, quoted, text_literal


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognize as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row
    before the shuffle.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return each table's name in ``name_col`` and its ``row_count``, including empty tables."""
    return union_all(
        df.selectExpr(
            f"{text_literal(name)} AS {quoted(name_col)}", "count(*) AS row_count"
        )
        for name, df in tables.items()
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``. A null in a non-nullable column fails the job."""
    select_exprs = []
    for field in schema:
        value_sql = f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"
        if not field.nullable:
            error_message = text_literal(f"{field.name} must not be null")
            value_sql = f"coalesce({value_sql}, raise_error({error_message}))"
        select_exprs.append(f"{value_sql} AS {quoted(field.name)}")
    return df.selectExpr(*select_exprs)
