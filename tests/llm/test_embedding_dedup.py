"""Test embedding links against brute-force cosine similarity, and binary quantization accuracy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gradelake.llm.embedding_dedup import CandidateFilter, link_embeddings
from tests.builders import make_df, collect_ordered_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    brute_force_components,
    sorted_reprs,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_near_threshold_vectors():
    rng = np.random.default_rng(1)
    centroids = unit(rng.normal(size=(6, 48)))[rng.integers(6, size=330)]
    noise = unit(rng.normal(size=centroids.shape)) * rng.uniform(
        0.15, 0.5, (len(centroids), 1)
    )
    vectors = ((centroids + noise) * rng.uniform(0.1, 9, (len(centroids), 1))).tolist()
    records = [(n, vector, int(n % 8 == 0)) for n, vector in enumerate(vectors)]
    records += [(1000 + n, vectors[1], 0) for n in range(40)] + [records[2]] * 2
    records += [
        (2000 + n, vector, 0) for n, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ]
    records += [(3000 + n, vectors[1], None) for n in range(2)]
    return records + [
        (None, vectors[3], 0),
        (None, [1.0], 0),
        (-1, [3, 4], 0),
        (-2, [6, 8.1], 0),
    ]


def brute_force(records):
    unit_vectors = [
        (
            None
            if label is None or vector in INVALID_EMBEDDINGS
            else unit(np.array(vector))
        )
        for _, vector, label in records
    ]

    def is_linked(i, j):
        a, b = unit_vectors[i], unit_vectors[j]
        is_comparable = a is not None and b is not None and len(a) == len(b)
        return bool(is_comparable and records[i][2] == records[j][2] and a @ b >= 0.93)

    ids = [record[0] for record in records]
    indices = range(len(records))
    degrees = [sum(is_linked(i, j) for j in indices if j != i) for i in indices]
    roots = brute_force_components(ids, is_linked)
    return [
        (vec_id, degree, root, root == vec_id)
        for vec_id, degree, root in zip(ids, degrees, roots)
    ]


@pytest.mark.parametrize(
    "block_size", [2048, 50, 4], ids=["one tile", "tiles", "tables"]
)
def test_links_match_brute_force_cosine_similarity(spark, nothing_is_small, block_size):
    records = make_near_threshold_vectors()
    linked_df = link_embeddings(
        with_conflicting_columns(make_df(spark, SCHEMA, records)), block_size=block_size
    )
    actual = collect_ordered_rows(
        linked_df, "vec_id", "n_links", "component_id", "kept"
    )
    assert sorted_reprs(actual) == sorted_reprs(brute_force(records))
    assert_extra_columns_preserved(linked_df, "kept")


def test_extreme_magnitudes_link_by_direction(spark):
    records = [
        (1, [1e300, 1e300], 0),
        (2, [1e-310, 1e-310], 0),
        (3, [1e300, 1e-300], 0),
    ]
    actual = collect_ordered_rows(
        link_embeddings(make_df(spark, SCHEMA, records)), "vec_id", "component_id"
    )
    assert dict(actual) == {1: 1, 2: 1, 3: 3}


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(make_df(spark, SCHEMA, [])).isEmpty()


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    candidate_filter = CandidateFilter(0.93, 0.02, 2048, seed=0)
    vectors, orthogonal = unit(rng.normal(size=(2, 3000, 100)))
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    queries = 0.93 * vectors + math.sqrt(1 - 0.93**2) * orthogonal
    codes, factors = candidate_filter.quantize(vectors)
    estimates = candidate_filter.estimate(codes, factors, queries)
    lower_bounds = 0.93 - candidate_filter.margins(factors, 8 * codes.shape[1])

    assert codes.shape == (3000, 16)
    assert np.diag(estimates).mean() == pytest.approx(0.93, abs=0.002)
    assert (np.diag(estimates) < lower_bounds).mean() < 0.01
    assert (np.diag(estimates) < (lower_bounds + 0.93) / 2).mean() > 0.01
    assert (estimates >= lower_bounds[:, None]).sum() <= 3000


def test_tiles_per_vector_grow_sublinearly_with_label_size():
    candidate_filter = CandidateFilter(0.93, 1e-6, 2048, seed=0)
    assert (
        candidate_filter.division(10_000) == (0, 1)
        and CandidateFilter(0.93, 1e-6, 4, 0).division(280)[0] > 0
    )
    num_planes, num_tables = candidate_filter.division(10**9)
    assert num_tables * 10**9 / 2**num_planes / 2048 < 200
