"""Test mix targets against iterative reallocation, and the properties of systematic sampling."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from gradelake.llm.mixing import mix_documents, plan_mix
from tests.builders import make_df, rows
from tests.llm.corpora import assert_extra_columns_preserved, with_conflicting_columns

SCHEMA = "doc_id long, source string, size long"


def compute_expected_allocation(sizes, weights):
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


def test_each_source_is_within_one_row_of_target(spark, either_size):
    rng = Random(1)
    counts = {
        "": 40,
        "B": 900,
        "a": 3,
        "b": 1,
        "empty": 0,
        "é": 150,
        "￮": 60,
        "😀": 9,
        None: 200,
    }
    records = [
        (source, rng.randrange(300)) for source, n in counts.items() for _ in range(n)
    ]
    records = [(doc_id, *record) for doc_id, record in enumerate(records)]
    records += [(None, "B", 50)] * 3 + [(-1, "empty", 0), (-2, "empty", None)]
    input_df = with_conflicting_columns(make_df(spark, SCHEMA, records))
    plan_df = plan_mix(input_df, (1, 2, 3))

    columns = ("source", "doc_id", "size", "source_size", "target", "copies", "taken")
    actual = rows(plan_df, *columns)
    by_source = defaultdict(list)
    sizes = Counter()
    for name, _, size, *rest in actual:
        by_source[name].append((size or 0, *rest))
        sizes[name] += size or 0
    targets = compute_expected_allocation(
        sizes, {name: rank % 3 + 1 for rank, name in enumerate(counts)}
    )
    assert len(actual) == len(records) and targets["a"] == 3 * sizes["a"]
    for name, source_rows in by_source.items():
        doc_sizes, source_sizes, actual_targets, copies, taken = zip(*source_rows)
        rate = targets[name] / (sizes[name] or 1)
        assert set(source_sizes) == {sizes[name]}
        assert actual_targets == pytest.approx([targets[name]] * len(source_rows))
        assert set(copies) <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(copies) - rate * len(source_rows)) < 1
        assert abs(sum(taken) - targets[name]) <= max(doc_sizes)
    assert rows(plan_mix(input_df.repartition(5), (1, 2, 3)), *columns) == actual
    assert_extra_columns_preserved(plan_df)


def test_mix_respects_named_weights_budget_and_seed(spark):
    records = [
        (n % 90 or None, ["web", None, "other"][n % 3], "two words") for n in range(120)
    ]
    input_df = with_conflicting_columns(
        make_df(spark, "doc_id long, source string, text string", records)
    )
    mixed_dfs = [
        mix_documents(input_df, {"web": 7, None: 1}, budget=0.8, seed=seed)
        for seed in (0, 1)
    ]
    mixes = [rows(df, "source", "doc_id", "copy") for df in mixed_dfs]
    assert_extra_columns_preserved(mixed_dfs[0])
    assert mixes[0] != mixes[1]
    for mix in mixes:
        assert Counter(name for name, *_ in set(mix)) == {"web": 84, None: 12}


def test_targets_are_capped_when_budget_exceeds_all_caps(spark):
    plan_df = plan_mix(
        make_df(spark, SCHEMA, [(1, "a", 5), (2, "b", 7)]), [1], budget=10
    )
    assert rows(plan_df, "target", "copies") == [(15, 3), (21, 3)]


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_df(spark, SCHEMA, []), [1]).isEmpty()
