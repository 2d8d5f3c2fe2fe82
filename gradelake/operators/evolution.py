"""Schema evolution for source fields that are not declared in the table schema.

Undeclared fields are stored as received in one array per row and promoted to columns on read.
This allows type widening without a rewrite, prevents unexpected fields from failing a merge,
and keeps the table independent of how its changes were batched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import quoted, text_literal
from gradelake.functions.strict_json import extract_field_values, extract_field_types
from gradelake.operators.log_checks import profile_fields
from gradelake.operators.topics import filter_by_tables, get_topic_prefix
from gradelake.schemas import SourceTable

UNDECLARED_FIELDS_COL = "undeclared_fields"
MAX_NEW_COLUMNS = 100

# Infer the narrowest type that fits all observed values. Arrays and objects stay JSON strings.
_COLUMN_TYPE_SQL = """
    CASE array_join(sort_array(collect_set(nullif(json_type, 'null'))), ' ')
        WHEN 'integer' THEN 'bigint'
        WHEN 'decimal' THEN 'double'
        WHEN 'decimal integer' THEN 'double'
        WHEN 'boolean' THEN 'boolean'
        ELSE 'string'
    END AS data_type"""


def undeclared_fields(log_df: DataFrame, sources: Sequence[SourceTable]) -> DataFrame:
    """Return change event fields missing from the table schema, with an inferred ``data_type``."""
    prefix = get_topic_prefix(log_df.sparkSession)
    is_declared = F.lit(False)
    for source in sources:
        is_source_topic = F.col("topic") == prefix + source.name
        is_declared |= is_source_topic & F.col("field_name").isin(source.image.names)
    return (
        profile_fields(filter_by_tables(log_df, *sources))
        .filter(~is_declared)
        .groupBy("topic", "field_name")
        .agg(F.expr(_COLUMN_TYPE_SQL), F.min("first_ts_ms").alias("first_ts_ms"))
    )


def extract_undeclared_fields(source: SourceTable) -> Column:
    """Extract undeclared fields from a decoded change's image; null if one is too large to parse."""

    def extract_fields(image: str) -> Column:
        return F.zip_with(
            F.map_entries(extract_field_types("value", image)),
            F.map_values(extract_field_values("value", image)),
            lambda entry, text: F.struct(
                entry.key.alias("name"),
                entry.value.alias("json_type"),
                text.alias("text"),
            ),
        )

    fields = F.when(F.col("op") == "d", extract_fields("before")).otherwise(
        extract_fields("after")
    )
    return F.filter(fields, lambda field: ~field["name"].isin(source.image.names))


def promote_undeclared_fields(df: DataFrame) -> DataFrame:
    """Promote the ``MAX_NEW_COLUMNS`` most frequent fields in ``UNDECLARED_FIELDS_COL`` to columns.

    The remaining fields stay in the array, as do fields with an empty name or a name that
    differs from another column's only by case, which Spark would treat as ambiguous.
    """
    if UNDECLARED_FIELDS_COL not in df.columns:
        return df
    overflows_bigint = "json_type = 'integer' AND try_cast(text AS bigint) IS NULL"
    fields_df = (
        df.select(F.inline(UNDECLARED_FIELDS_COL))
        .withColumn("json_type", F.expr(f"if({overflows_bigint}, 'string', json_type)"))
        .groupBy("name")
        .agg(F.expr(_COLUMN_TYPE_SQL), F.count("*").alias("uses"))
    )
    used_names = {"", *map(str.lower, df.columns)}
    promoted_exprs = {}
    for name, data_type, _ in sorted(
        fields_df.orderBy(F.desc("uses"), "name").take(MAX_NEW_COLUMNS)
    ):
        if name.lower() not in used_names:
            used_names.add(name.lower())
            matches_sql = f"filter({UNDECLARED_FIELDS_COL}, member -> member.name = {text_literal(name)})"
            promoted_exprs[name] = (
                f"CAST(try_element_at({matches_sql}, -1).text AS {data_type}) AS {quoted(name)}"
            )
    remaining_fields = F.filter(
        UNDECLARED_FIELDS_COL, lambda field: ~field["name"].isin(list(promoted_exprs))
    )
    declared_cols = [
        quoted(name) for name in df.columns if name != UNDECLARED_FIELDS_COL
    ]
    return df.select(
        *declared_cols,
        *map(F.expr, promoted_exprs.values()),
        remaining_fields.alias(UNDECLARED_FIELDS_COL),
    )
