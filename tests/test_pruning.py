"""Test that pruning filters out most rows before a shuffle, even with large, sparse key sets."""

from __future__ import annotations

from gradelake.operators.pruning import pruned_semi_join, split_by_keys
from tests.builders import make_df, rows


def test_split_by_sparse_keys_has_few_false_positives(spark, nothing_is_small):
    stored_df = spark.range(-50_000, 50_000)
    keys_df = spark.range(-50_000, 50_000, 100)
    candidate_rows, pruned_rows = (rows(df) for df in split_by_keys(stored_df, keys_df))
    assert set(rows(keys_df)) <= set(candidate_rows) and len(candidate_rows) < 1100
    assert sorted(candidate_rows + pruned_rows) == rows(stored_df)


def test_pruned_semi_join_is_exact_for_extreme_duplicate_and_null_keys(
    spark, nothing_is_small
):
    keys = [None, -(2**63), -1025, -1, 0, 63, 63, 64, 1024, 2**63 - 1]
    stored_df = make_df(spark, "id long, key long", enumerate(keys))
    for key_type, lookup_keys in (
        ("long", keys[1::2]),
        ("int", [None, -1025, 63, 63, 7]),
    ):
        matched_df = pruned_semi_join(
            stored_df,
            make_df(spark, f"key {key_type}", zip(lookup_keys)),
            spread_by=["id"],
        )
        assert rows(matched_df, "key") == [
            (key,) for key in keys[1:] if key in lookup_keys
        ]
