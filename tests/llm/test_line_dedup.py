"""Test line deduplication against a brute-force comparison of all pairs of lines."""

from __future__ import annotations

import re
from fractions import Fraction
from random import Random

import pytest

from gradelake.llm.line_dedup import remove_similar_lines
from tests.builders import collect_ordered_rows, rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    id_order,
    sorted_reprs,
    make_edge_case_rows,
    generate_words,
    words_of,
)


def brute_force(source_df, threshold):
    records = collect_ordered_rows(
        source_df.selectExpr("doc_id", "xxhash64(text)", "text")
    )
    seen = set()
    results = {}
    min_jaccard = Fraction(str(threshold))
    for doc_id, _, text in sorted(
        set(records), key=lambda row: (id_order(row[0]), row[1])
    ):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            words = frozenset(words_of(line.lower()))
            overlaps = ((len(words & other), len(words) + len(other)) for other in seen)
            if words and any(
                overlap * (1 + min_jaccard) >= min_jaccard * total
                for overlap, total in overlaps
                if overlap
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen.add(words)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            removed_indices,
        )
    return [results[doc_id, text] for doc_id, _, text in records]


def make_near_threshold_lines():
    rng = Random(1)
    base_lines = [
        generate_words(rng, size, 400) for size in (1, 2, 4, 5, 9, 10, 20, 20, 45, 300)
    ]

    def make_line():
        words = rng.choice([*base_lines, generate_words(rng, rng.randrange(9), 12)])
        return " ".join(
            apply_random_edits(rng, words, rng.randrange(2 + len(words) // 3))
        )

    return [
        (n, "\n".join(make_line() for _ in range(6)))
        for n in rng.sample(range(150), 150)
    ]


@pytest.mark.parametrize(
    ("threshold", "block_entries"), [(0.8, 8192), (0.8, 4), (0.5, 16), (1, 4)]
)
def test_removed_lines_match_brute_force(spark, threshold, block_entries):
    source_df = documents(spark, make_near_threshold_lines() + make_edge_case_rows())
    deduped_df = remove_similar_lines(source_df, threshold, block_entries)
    actual = collect_ordered_rows(deduped_df, "doc_id", "text", "removed_lines")
    assert sorted_reprs(actual) == sorted_reprs(brute_force(source_df, threshold))


def test_threshold_is_inclusive_and_removed_lines_still_match(
    spark, nothing_is_small, stored_plans
):
    texts = ["a b c d\n\nD  c\tb a a", "a b c d e\n \nx", "a b c d e f\na b c"]
    deduped_df = remove_similar_lines(documents(spark, enumerate(texts)))
    assert rows(deduped_df, "doc_id", "text", "removed_lines") == [
        (0, "a b c d\n", [2]),
        (1, " \nx", [0]),
        (2, "a b c", [0]),
    ]
    assert_extra_columns_preserved(deduped_df)
    plans = [*stored_plans, deduped_df._jdf.queryExecution().executedPlan().toString()]
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, [])).isEmpty()
