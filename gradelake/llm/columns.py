"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def sanitize_utf8(text_column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since Spark accepts them but Python does not."""
    return F.make_valid_utf8(text_column).alias("text")


def row_key(id_column: str, content_hash: Column) -> Column:
    """Build a row key that handles null or duplicate ids, sorting by id (nulls last), then hash."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("id"),
        content_hash.alias("content"),
    )


def document_key() -> Column:
    """Build the document key. Rows with the same id and text are duplicates of one document."""
    return row_key("doc_id", F.xxhash64("text"))


def nest_row(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    aliased_columns = [value.alias(name) for name, value in temp_columns.items()]
    return rows.select(
        F.struct(*map(quoted, rows.columns)).alias("row"), *aliased_columns
    )


def unnest_row(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Restore the columns nested by :func:`nest_row`, then add or overwrite ``output_columns``."""
    new_columns = {name: value.alias(name) for name, value in output_columns.items()}
    restored_columns = [
        new_columns.pop(name.lower(), F.col("row")[name].alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*restored_columns, *new_columns.values())


def with_non_inlined_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column the optimizer cannot inline into a lambda or filter, avoiding re-evaluation."""
    return rows.withColumn(name, F.explode(F.array(value)))


def similarity_ratio(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so size comparisons are exact at the boundary."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold is above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)
