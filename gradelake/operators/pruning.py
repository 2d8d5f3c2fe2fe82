"""Data-skipping filters that prune the parts of a table that cannot match a batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from gradelake.functions.columns import quoted
from gradelake.operators.joins import is_broadcastable, join_lookup

MAX_RANGES = 64
_MAX_BLOCKS = 10_000
# Key bitmaps use 1,024-bit pages and are capped at 32 MB.
_PAGE_BITS = 10
_MAX_PAGES = 1 << 18


def pruned_semi_join(
    df: DataFrame, keys: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``.

    A large table is first filtered by ranges of the first key column. If its files are roughly
    sorted by that column, Parquet statistics let the scan skip most of them. If ``keys`` is
    also large, only the candidate rows from :func:`split_by_keys` are shuffled.
    """
    if not is_broadcastable(df):
        if is_broadcastable(keys):
            df = df.filter(covering_ranges(keys, keys.columns[0]))
        else:
            df, _ = split_by_keys(df, keys)
    return join_lookup(df, keys, keys.columns, "left_semi", spread_by=spread_by)


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that cannot.

    Small key sets are broadcast. Large ones are reduced to range filters, plus a bitmap for
    integers, since ranges prune little when keys are scattered. Rows with a null key may be
    missing from both outputs.
    """
    if is_broadcastable(keys):
        broadcast_df = F.broadcast(keys)
        return df.join(broadcast_df, keys.columns, "semi"), df.join(
            broadcast_df, keys.columns, "anti"
        )
    column = keys.columns[0]
    is_in_range = covering_ranges(keys, column)
    if not all(
        isinstance(input_df.schema[column].dataType, IntegralType)
        for input_df in (df, keys)
    ):
        return df.filter(is_in_range), df.filter(~is_in_range)
    page, word, bit = _bitmap_position_sql(column)
    is_candidate = is_in_range & F.expr(
        f"_page = {page} AND getbit(_words[{word}], {bit}) = 1"
    )
    bitmap_df = F.broadcast(_build_key_bitmap(keys, column))
    return df.join(bitmap_df, is_candidate, "semi"), df.join(
        bitmap_df, is_candidate, "anti"
    )


def _bitmap_position_sql(column: str) -> tuple[str, str, str]:
    """Return SQL for an integer's page, word and bit. Nearby values use distinct bits of a page."""
    key_sql = f"bigint({quoted(column)})"
    hash_sql = f"xxhash64(shiftright({key_sql}, {_PAGE_BITS}))"
    offset_sql = (
        f"int(({key_sql} ^ shiftright({hash_sql}, 32)) & {(1 << _PAGE_BITS) - 1})"
    )
    return (
        f"pmod({hash_sql}, {_MAX_PAGES})",
        f"shiftright({offset_sql}, 6)",
        f"({offset_sql} & 63)",
    )


def _build_key_bitmap(keys: DataFrame, column: str) -> DataFrame:
    """Build a bitmap of ``column`` values, with one ``_words`` array per non-empty ``_page``."""
    page, word, bit = _bitmap_position_sql(column)
    bitmasks_df = keys.selectExpr(
        f"{page} AS _page", f"{word} AS word", f"shiftleft(1L, {bit}) AS mark"
    )
    words_sql = ", ".join(
        f"bit_or(if(word = {n}, mark, 0L))" for n in range((1 << _PAGE_BITS) // 64)
    )
    return bitmasks_df.groupBy("_page").agg(F.expr(f"array({words_sql}) AS _words"))


def covering_ranges(keys: DataFrame, column: str) -> Column:
    """Build a filter of at most ``MAX_RANGES`` ranges covering all ``column`` values in ``keys``.

    The widest gaps are excluded, so a few old keys in a batch of new ones do not force a scan
    of everything in between. Nothing is pruned if the values are too scattered or are neither
    integers nor timestamps.
    """
    quoted_col = quoted(column)
    data_type = keys.schema[column].dataType
    if isinstance(data_type, IntegralType):
        value_sql, literal_template, block_bits = quoted_col, "{}L", 20
    elif isinstance(data_type, TimestampType):
        value_sql, literal_template, block_bits = (
            f"unix_micros({quoted_col})",
            "timestamp_micros({}L)",
            32,
        )
    else:
        return F.lit(True)
    blocks = (
        keys.selectExpr(f"{value_sql} AS n")
        .dropna()
        .groupBy(F.shiftright("n", block_bits))
    )
    bounds_df = blocks.agg(F.min("n").alias("low"), F.max("n").alias("high"))
    block_bounds = bounds_df.orderBy("low").limit(_MAX_BLOCKS + 1).collect()
    if len(block_bounds) > _MAX_BLOCKS:
        return F.lit(True)
    ranges = merge_nearest_ranges(
        [(row["low"], row["high"]) for row in block_bounds], MAX_RANGES
    )
    predicates = [
        f"{quoted_col} BETWEEN {literal_template.format(low)} AND {literal_template.format(high)}"
        for low, high in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


def merge_nearest_ranges(
    ranges: list[tuple[int, int]], most: int
) -> list[tuple[int, int]]:
    """Merge sorted ranges across the smallest gaps until no more than ``most`` remain."""
    if not ranges:
        return []
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    starts = [0, *sorted(indices_by_gap[: most - 1])]
    ends = [*starts[1:], len(ranges)]
    return [(ranges[start][0], ranges[end - 1][1]) for start, end in zip(starts, ends)]
