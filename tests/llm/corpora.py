"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm.columns import WORD_PATTERN
from tests.builders import make_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' temporary or output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "root",
    "document",
    "content",
    "checksum",
    "lines",
    "words",
    "kept",
    "lot",
    "origin",
    "cut",
    "measures",
    "shard",
    "_salt",
    "N_Shingles",
    "a.b",
    "two `words`",
)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        WORD_PATTERN, (text or "").translate(_ASCII_LOWER) if lower else text or ""
    )


def generate_words(rng: Random, length: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(rng: Random, words: Sequence[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words


def make_edge_case_rows(
    long_line_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with null, blank, unusual and very long texts, and null, duplicate and extreme ids."""
    rng = Random(0)
    long_text = "\n".join(
        " ".join(generate_words(rng, size)) for size in (long_line_words, 30, 1)
    )
    duplicate_text, null_id_text = (" ".join(generate_words(rng, 60)) for _ in range(2))
    texts = [
        None,
        "",
        " \t\r\n\n",
        "one",
        "ONE",
        "É é x y 😀\x00\x1c",
        "a\vb\fc\r\nd\te",
        long_text,
    ]
    return [
        *((-10 - i, text) for i, text in enumerate(texts)),
        *[(-2, duplicate_text)] * 2,
        (-2, "another text under a repeated id"),
        (None, null_id_text),
        (2**63 - 1, null_id_text),
        (None, "only a row without an id has this"),
        (None, None),
        (-(2**63), "the lowest id"),
    ]


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", records).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def assert_extra_columns_preserved(df: DataFrame, *overwritten: str) -> None:
    row = df.first()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert {
        name for name in CONFLICTING_COLUMNS if row.asDict().get(name) != "extra"
    } == set(overwritten)


def id_order(identifier: int | None) -> tuple[bool, int]:
    return identifier is None, identifier or 0


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum id in each row's connected component by comparing all pairs of rows."""
    components = [{row} for row in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if components[i] is not components[j] and is_linked(i, j):
            merged = components[i] | components[j]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component), key=id_order) for component in components
    ]


def sorted_reprs(records: Iterable) -> list[str]:
    return sorted(map(repr, records))
