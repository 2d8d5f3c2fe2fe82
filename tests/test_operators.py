"""Test skew-resistant operators against brute-force results and check partition balance."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradelake.operators import log_checks, pruning, running
from gradelake.operators.as_of import join_as_of
from gradelake.operators.components import component_roots
from gradelake.operators.intervals import count_active_intervals
from gradelake.operators.joins import HotKeys, is_broadcastable, join_lookup
from gradelake.operators.median import exact_median
from tests.builders import at, bronze, make_df, message, rows


@pytest.fixture
def skewed(spark, nothing_is_small):
    """Yield 90,000 rows, a third with one hot key and a third with a null key.

    AQE is disabled to keep the shuffle partitions fixed.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    yield spark.range(90_000).selectExpr("id", key_expr)
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def largest_task_share(df):
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(spark, skewed, how):
    lookup_df = spark.range(0, 1000, 7).selectExpr("int(id) AS key", "id * 2 AS value")
    joined_df = join_lookup(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.28


def test_hot_key_threshold_is_relative_to_rows_per_partition(spark):
    keys_df = spark.range(400_000).selectExpr("if(id % 4 = 0, -1, id % 99) AS key")
    [(hot_key_hash,)] = rows(spark.range(1).selectExpr("xxhash64(-1L)"))
    assert HotKeys(keys_df, ["key"]).hashes == [hot_key_hash]


def test_join_lookup_rejects_full_join_to_avoid_duplicating_unmatched_rows(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])


def test_is_broadcastable_requires_known_small_size(spark):
    assert is_broadcastable(spark.range(1000))
    assert not is_broadcastable(spark.range(10**9).filter("id = 1"))
    assert not is_broadcastable(spark.createDataFrame([(1,)], "id int"))


def test_skewed_window_partition_is_split_across_tasks(skewed):
    numbered_df = running.with_window_aggregates(
        skewed, ["key"], ["id"], before=running.sum_before(F.lit(1))
    )
    assert largest_task_share(numbered_df) < 0.28
    assert numbered_df.filter("key IS NULL AND before != id div 3").isEmpty()


def test_window_plan_stays_small_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "200")
    source_df = session.range(10).withColumn("key", F.lit(1))
    result_df = running.with_window_aggregates(
        source_df, ["key"], ["id"], total=running.sum_before("id")
    )
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("element_at")
        < 50
    )


def test_window_aggregates_match_brute_force(spark, either_size):
    rng = Random(1)
    choice = rng.choice
    records = [
        (choice([None, 1, 1, n]), choice([None, 1, 2, 3]), n, choice([None, n]))
        for n in rng.sample(range(600), 600)
    ]
    groups = defaultdict(list)
    for record in sorted(records, key=lambda row: (row[1] or 0, row[2])):
        groups[record[0]].append(record)
    expected = []
    for group_rows in groups.values():
        values = [row[3] for row in group_rows]
        padded_rows = [None, *({"value": value} for value in values), None]
        non_null = [value for value in values if value is not None]
        group_aggs = (sum(non_null), max(non_null)) if non_null else (None, None)
        for i, current_row in enumerate(group_rows):
            preceding = [value for value in values[:i] if value is not None]
            lag_lead = padded_rows[i], padded_rows[i + 2]
            expected.append(
                (
                    current_row[2],
                    *lag_lead,
                    sum(preceding),
                    max(preceding, default=None),
                    *group_aggs,
                )
            )

    result_df = running.with_window_aggregates(
        make_df(spark, "key int, time int, id int, value int", records),
        ["key"],
        ["time", "id"],
        previous=running.previous_row("value"),
        following=running.next_row("value"),
        total=running.sum_before("value"),
        highest=running.max_before("value"),
        whole_total=running.group_sum("value"),
        whole_highest=running.group_max("value"),
    )
    assert rows(result_df.drop("key", "time", "value")) == sorted(expected)


def test_as_of_join_selects_latest_valid_version_among_nested_intervals(
    spark, either_size
):
    rng = Random(2)
    durations = [-1, 0, 1, 3, 20, 90]
    versions = [
        (
            key,
            at(start),
            at(start + rng.choice(durations)) if rng.random() > 0.03 else None,
        )
        for key in (1, 2)
        for start in rng.sample(range(300), 70)
    ]
    events = [(n, rng.choice([1, 2, 3, None]), at(n % 330 - 5)) for n in range(900)]
    events.append((900, 1, None))

    def find_version_start(key, time):
        candidates = [v for v in versions if v[0] == key and time and v[1] <= time]
        return max(
            (v[1] for v in candidates if v[2] is None or v[2] > time), default=None
        )

    joined_df = join_as_of(
        make_df(spark, "id long, key long, time timestamp", events),
        make_df(spark, "key long, start_date timestamp, end_date timestamp", versions),
        "key",
        "id",
        "time",
    )
    assert rows(joined_df, "id", "start_date") == [
        (n, find_version_start(key, time)) for n, key, time in events
    ]


def test_connected_components_handle_long_chains_and_star_graphs(spark, either_size):
    rng = Random(3)
    nodes = rng.sample(range(-500, 500), 330)
    random_chain = nodes[:100]
    sorted_chain = sorted(nodes[100:200])
    star = nodes[200:]
    edges = [
        *pairwise(random_chain),
        *pairwise(sorted_chain),
        *((star[0], node) for node in star),
    ]
    edges += [(999, 999), (None, nodes[0]), *edges[:20]]
    expected = [
        (n, min(component))
        for component in (random_chain, sorted_chain, star)
        for n in component
        if n != min(component)
    ]
    assert rows(component_roots(make_df(spark, "a long, b long", edges))) == sorted(
        expected
    )


def test_active_interval_counts_match_brute_force(spark):
    rng = Random(4)
    intervals = [(1, 1440, 2880), (2, -1440, 0)]
    for _ in range(60):
        start = rng.randrange(-3000, 9000)
        length = rng.choice([-5, 0, 1, 30, 30, 1500])
        intervals.append((rng.choice([None, 1, 1, 2, 3]), start, start + length))
    owners_by_point = defaultdict(list)
    for owner, start, end in intervals:
        for point in range(start, end):
            owners_by_point[point].append(owner)
    counts_df = count_active_intervals(
        make_df(spark, "who int, a long, b long", intervals), "who", "a", "b"
    )
    assert rows(counts_df) == sorted(
        (p, len(o), len(set(o) - {None})) for p, o in owners_by_point.items()
    )


def test_median_is_exact(spark, either_size):
    groups = {
        1: [5],
        2: [1, 4],
        3: [-1, -1, 9, 9],
        4: [1, 1, 1, 8],
        5: [2**31 - 1, 2**31 - 2],
    }
    groups[6] = [n * n % 401 for n in range(700)]
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(
        make_df(spark, "k int, v int", [*records, (7, None)]), ["k"], "v", "m"
    )
    assert rows(medians_df) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


def test_finds_offset_gaps_within_and_across_bitmap_words(spark, either_size):
    offsets = [
        -70,
        -64,
        -1,
        *range(200),
        255,
        256,
        258,
        319,
        320,
        *range(384, 448),
        2**63 - 1,
    ]
    bronze_df = bronze(
        spark, *[message(None, offset=n) for n in offsets * 2], message("", partition=1)
    )
    expected_gaps = [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(offsets) if b > a + 1
    ]
    assert (
        rows(log_checks.find_offset_gaps(bronze_df).drop("topic", "partition"))
        == expected_gaps
    )


def test_covering_ranges_exclude_wide_gaps(spark):
    keys = [-(2**63), 5, 9, 10**9, 2**63 - 1]
    stored_df = make_df(spark, "id long", [(n,) for n in (*keys, 4, 10, 10**8, 2**62)])
    keys_df = make_df(spark, "id long", [(n,) for n in (*keys, None)])
    assert rows(stored_df.filter(pruning.covering_ranges(keys_df, "id"))) == [
        (n,) for n in keys
    ]
    assert stored_df.filter(pruning.covering_ranges(keys_df.limit(0), "id")).isEmpty()


def test_covering_ranges_support_timestamps(spark):
    stored_df = make_df(spark, "t timestamp", [(at(days=day),) for day in range(5)])
    key_rows = [(at(days=1),), (at(days=3),)]
    predicate = pruning.covering_ranges(make_df(spark, "t timestamp", key_rows), "t")
    assert rows(stored_df.filter(predicate)) == key_rows


@given(st.sets(st.integers(), max_size=300))
def test_merged_ranges_respect_limit_and_cover_all_values(values):
    ranges = pruning.merge_nearest_ranges(
        [(value, value) for value in sorted(values)], most=8
    )
    assert len(ranges) == min(8, len(values))
    assert all(any(low <= value <= high for low, high in ranges) for value in values)
