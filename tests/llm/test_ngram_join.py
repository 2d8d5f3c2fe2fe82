"""Test the shingle similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gradelake.llm import ngram_join
from gradelake.llm.linking import find_component_roots, local_component_roots
from gradelake.llm.ngram_join import (
    choose_size_boundary,
    estimate_cost_by_size,
    drop_similar_documents,
    group_similar_documents,
    find_similar_text_pairs,
)
from tests.builders import make_df, collect_ordered_rows, rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    brute_force_components,
    documents,
    apply_random_edits,
    sorted_reprs,
    make_edge_case_rows,
    generate_words,
    words_of,
)


def get_shingles(text, size):
    words = words_of(text, lower=True)
    starts = range(max(1, len(words) - size + 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def brute_force(records, size, threshold):
    min_jaccard = Fraction(str(threshold))
    shingles = [get_shingles(text, size) for _, text in records]

    def is_similar(i, j):
        overlap = len(shingles[i] & shingles[j])
        return overlap and overlap >= min_jaccard * (
            len(shingles[i]) + len(shingles[j]) - overlap
        )

    ids = [doc_id for doc_id, _ in records]
    return list(zip(ids, map(len, shingles), brute_force_components(ids, is_similar)))


def make_near_threshold_texts():
    """Generate near-duplicates by editing earlier texts, forming both chains and dense clusters."""
    rng = Random(1)
    common_prefix = generate_words(rng, 30)
    texts = [generate_words(rng, size) for size in (2, 3, 7, 12, 25, 60, 60, 200, 700)]
    texts += [common_prefix + generate_words(rng, size) for size in range(12)]
    texts += [generate_words(rng, rng.randrange(1, 7), 3) for _ in range(40)]
    texts += texts[:9] * 4
    for _ in range(300):
        words = rng.choice(texts)
        texts.append(
            apply_random_edits(rng, words, rng.randrange(2 + len(words) // 20))
        )
    return list(zip(rng.sample(range(len(texts)), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("size", "threshold", "boundary"),
    [
        (3, 0.9, None),
        (5, 0.8, 0),
        (5, 0.8, 56),
        (3, 0.9, 1000),
        (1, 0.3, 9),
        (2, 1, None),
    ],
)
def test_groups_match_brute_force_for_any_size_boundary(
    spark, size, threshold, boundary
):
    records = make_near_threshold_texts() + make_edge_case_rows()
    input_df = documents(spark, records)
    groups_df = group_similar_documents(
        input_df, size, threshold, boundary, shard_bytes=50_000
    )
    actual = collect_ordered_rows(groups_df, "doc_id", "n_shingles", "component_id")
    assert sorted_reprs(actual) == sorted_reprs(brute_force(records, size, threshold))


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ENTRIES", 3)
    records = sorted(make_near_threshold_texts())
    expected = []
    class_ids = {text: doc_id for doc_id, text in reversed(records) if text}
    shingles = sorted(
        (doc_id, get_shingles(text, 5)) for text, doc_id in class_ids.items()
    )
    for (left_id, left), (right_id, right) in combinations(shingles, 2):
        if 5 * len(left & right) >= 4 * len(left | right):
            expected.append((left_id, right_id, len(left & right) / len(left | right)))
    assert rows(find_similar_text_pairs(documents(spark, records))) == expected
    members = rows(
        group_similar_documents(documents(spark, records)), "doc_id", "class_id"
    )
    assert members == [
        (doc_id, class_ids.get(text, doc_id)) for doc_id, text in records
    ]


def test_deduplication_keeps_one_row_per_group(spark, nothing_is_small):
    words = [f"w{n}" for n in range(14)]
    at_threshold = " ".join(words[:12]).upper()
    below_threshold = " ".join(words[3:])
    records = [
        (5, " ".join(words)),
        (3, at_threshold),
        (3, at_threshold),
        (4, below_threshold),
        (8, ""),
        (9, ""),
        (7, None),
    ]
    deduped_df = drop_similar_documents(documents(spark, records))
    assert rows(deduped_df, "doc_id", "text") == [
        (3, at_threshold),
        (4, below_threshold),
        (7, None),
        (8, ""),
        (9, ""),
    ]
    assert_extra_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    groups_df = group_similar_documents(documents(spark, []))
    assert groups_df.isEmpty() and "N_Shingles" not in groups_df.columns


def test_size_boundary_balances_posting_list_length_and_subset_count(spark):
    def compute_boundary(frequency, copies=1):
        records = [
            (size, range(size // 5), [frequency] * (size // 5))
            for size in (20, 100, 1000)
        ]
        schema = "size long, prefix array<long>, frequencies array<long>"
        return choose_size_boundary(
            estimate_cost_by_size(make_df(spark, schema, records * copies)).collect()
        )

    assert [compute_boundary(frequency) for frequency in (2, 300, 5000)] == [0, 20, 100]
    assert compute_boundary(300, copies=300) == 0


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_component_roots_are_lowest_reachable_nodes(edges):
    roots = local_component_roots(20, *np.array(edges, int).reshape(-1, 2).T)
    assert roots.tolist() == brute_force_components(
        range(20), lambda a, b: {(a, b), (b, a)} & set(edges)
    )


def test_chain_spanning_multiple_tasks_forms_one_component(spark):
    node_template = (
        "named_struct('unnamed', false, 'id', id + {0}, 'content', 0L) AS end{0}"
    )
    edges_df = spark.range(60).selectExpr(
        node_template.format(0), node_template.format(1)
    )
    roots_df = find_component_roots(edges_df, links_per_task=20).selectExpr(
        "node.id AS node", "root.id AS root"
    )
    assert rows(roots_df) == [(node_id, 0) for node_id in range(1, 61)]
