"""Exact Jaccard self-join on word shingles, using the size-aware method (Deng, Tao and Li, 2018).

Similar sets share two shingles in their prefixes, so this reduces to an overlap join with a
threshold of two. *Light* (small) sets enumerate the two-element subsets of their prefix and join on
those. *Heavy* sets scan the inverted list of each prefix shingle and count matches per candidate.
Subsets are numerous but rarely shared; inverted lists are few but can be long. The size boundary
between light and heavy minimizes the estimated total cost. Every edge is verified on the full sets.

Duplicate groups are never expanded into all pairs. Identical texts are deduplicated up front.
Near-duplicates are first compared only with the centres of their buckets, and the exhaustive search
that follows skips pairs that are already in the same connected component.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gradelake.llm.batches import unpack_binary_column
from gradelake.llm.columns import nest_row, document_key, similarity_ratio, unnest_row
from gradelake.llm.linking import (
    NODE_TYPE,
    find_component_roots,
    local_component_roots,
    node_id,
)
from gradelake.llm.shards import SHARD_BYTES
from gradelake.llm.shingle_sets import BITMAP_WIDTH, build_shingle_sets
from gradelake.llm.workspace import Workspace, materialize_for_application
from gradelake.operators.joins import HotKeys, join_lookup

_PREFIX_OVERLAP = 2
# Shuffling and sorting one entry costs about as much as this many comparisons within a bucket.
_ENTRY_COST = 100
BLOCK_ENTRIES = 1024


def group_similar_documents(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A set holds the distinct n-grams of ``shingle_words`` words, ASCII-lowercased and compared by
    64-bit hash. A shorter text forms a single shingle. Null texts and texts without words never
    match.

    Returns every input row and column, plus ``n_shingles``, ``class_id`` (the lowest ``doc_id``
    with identical text) and ``component_id`` (the lowest in the connected component). Null ids sort
    last, so a group's id is null only if all its ids are. Matching depends only on the text, even
    when ids or entire rows are duplicated. There is no limit on text length.

    ``boundary`` is the maximum size of a light set, chosen by estimated cost by default.
    ``shard_bytes`` is the amount of text a task processes at once. Neither affects the result.
    """
    rows = _with_component_roots(
        documents, shingle_words, threshold, boundary, shard_bytes
    )
    id_columns = {
        "class_id": node_id(F.col("original")),
        "component_id": node_id(F.col("root")),
    }
    return unnest_row(rows, n_shingles=F.col("size"), **id_columns)


def find_similar_text_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return every pair of distinct texts that match under :func:`group_similar_documents`.

    Each row has ``class_id``, the higher ``other_class_id`` and their ``jaccard`` similarity.
    Unlike the grouped output, this result is quadratic in the size of a near-duplicate group.
    """
    with Workspace() as workspace:
        join = _SetSimilarityJoin.plan(
            _with_document_keys(documents), shingle_words, threshold, workspace
        )
        edges = materialize_for_application(join.all_links(workspace))
    lower_id, higher_id = (
        node_id(func("node", "other")) for func in (F.least, F.greatest)
    )
    return edges.select(
        lower_id.alias("class_id"), higher_id.alias("other_class_id"), "jaccard"
    )


def drop_similar_documents(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate to one row per :func:`group_similar_documents` group, keeping the lowest id."""
    rows = _with_component_roots(documents, shingle_words, threshold)
    grouped_roots = rows.filter("node = root").groupBy("content", "checksum", "node")
    return unnest_row(grouped_roots.agg(F.first("row").alias("row")))


def _with_component_roots(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    boundary: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Nest each row and add its ``node``, shingle set ``size`` and component ``root``."""
    rows = _with_document_keys(documents)
    with Workspace() as workspace:
        join = _SetSimilarityJoin.plan(
            rows, shingle_words, threshold, workspace, boundary, shard_bytes
        )
        components = materialize_for_application(
            join.all_sets.join(join.roots(workspace), "node", "left").selectExpr(
                "node.content",
                "checksum",
                "size",
                "node AS original",
                "nvl(root, node) AS root",
            )
        )
    joined = join_lookup(rows, components, ["content", "checksum"], spread_by=["node"])
    return joined.withColumns(
        {name: F.expr(f"if(size = 0, node, {name})") for name in ("original", "root")}
    )


def _with_document_keys(documents: DataFrame) -> DataFrame:
    """Nest each row and add its ``node`` and exact-match keys, ``content`` and ``checksum``."""
    rows = nest_row(
        documents, node=document_key(), checksum=F.coalesce(F.crc32("text"), F.lit(-1))
    )
    return rows.withColumn("content", F.col("node.content"))


def estimate_cost_by_size(sets: DataFrame) -> DataFrame:
    """Estimate the light and heavy join costs per size class (four classes per doubling).

    A heavy set scans the inverted lists of its prefix, whose lengths are bounded by the shingle
    frequencies. A light set scans the lists of its subsets. Those lengths are measured on pairs of
    adjacent shingles, because among near-duplicates a pair is hardly rarer than a single shingle.
    """
    entries = sets.selectExpr("*", "posexplode(prefix) AS (place, shingle)").selectExpr(
        "floor(4 * log2(size)) AS class",
        "xxhash64(get(prefix, place - 1), shingle) AS neighbours",
        "size",
        "place",
        "frequencies[place] AS frequency",
    )
    costs = entries.groupBy("class", "neighbours").agg(
        F.expr("max(size) AS largest"),
        F.expr("sum(if(place = 0, size, 0)) AS shingles"),
        F.expr(f"sum(double(place)) * ({_ENTRY_COST} + count(*)) AS light"),
        F.expr(f"sum(double({_ENTRY_COST} + frequency)) AS heavy"),
    )
    totals = [F.sum(name).alias(name) for name in ("shingles", "light", "heavy")]
    return costs.groupBy("class").agg(F.max("largest").alias("largest"), *totals)


def choose_size_boundary(size_classes: list) -> int:
    """Return the lowest-cost light set size limit, given :func:`estimate_cost_by_size` rows."""
    size_classes = sorted(size_classes, key=lambda row: row["largest"])
    extra_costs = accumulate(
        (row["light"] - row["heavy"] for row in size_classes), initial=0
    )
    return min(zip(extra_costs, [0, *(row["largest"] for row in size_classes)]))[1]


@dataclass(frozen=True)
class _SetSimilarityJoin:
    """Self-join of ``sets``, the members of ``all_sets`` that could match, in ``cells`` shards."""

    all_sets: DataFrame
    sets: DataFrame
    ratio: Fraction
    boundary: int
    cells: int

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        shingle_words: int,
        threshold: float,
        workspace: Workspace,
        boundary: int | None = None,
        shard_bytes: int = SHARD_BYTES,
    ) -> _SetSimilarityJoin:
        """Materialize a shingle set per distinct text and choose the light/heavy size boundary."""
        if shingle_words < 1:
            raise ValueError("A shingle has at least one word.")
        ratio = similarity_ratio(threshold)
        distinct_texts = workspace.store(
            rows.groupBy("content", "checksum")
            .agg(F.min("node").alias("node"), F.first("row.text").alias("text"))
            .withColumn("set_id", F.monotonically_increasing_id())
            .withColumn("n_bytes", F.octet_length("text"))
        )
        sets = workspace.store(
            build_shingle_sets(
                distinct_texts, shingle_words, ratio, _PREFIX_OVERLAP, shard_bytes
            )
        )
        workspace.release(distinct_texts)
        candidate_sets = sets.filter("size(prefix) > 0")
        size_classes = estimate_cost_by_size(candidate_sets).collect()
        n_shards = max(
            1, -(-8 * sum(row["shingles"] for row in size_classes) // shard_bytes)
        )
        boundary = choose_size_boundary(size_classes) if boundary is None else boundary
        return cls(sets, candidate_sets, ratio, boundary, n_shards)

    def roots(self, workspace: Workspace) -> DataFrame:
        roots = find_component_roots(
            workspace.store(self._spanning(self._pairs_with_centres()))
        )
        sets_with_roots = self.sets.join(roots, "node", "left")
        labelled_sets = sets_with_roots.withColumn(
            "team", F.xxhash64(F.coalesce("root", "node"))
        )
        unresolved_entries = workspace.store(self._undecided_entries(labelled_sets))
        new_edges = workspace.store(
            self._spanning(self._pairs_across_teams(unresolved_entries))
        )
        return (
            roots
            if new_edges.isEmpty()
            else find_component_roots(roots.union(new_edges))
        )

    def all_links(self, workspace: Workspace) -> DataFrame:
        singletons = self.sets.withColumn("team", F.col("set_id"))
        ratio = self.ratio
        entries = workspace.store(self._undecided_entries(singletons))
        tiles = self._tiles(self._pairs_across_teams(entries))
        schema = f"node {NODE_TYPE}, other {NODE_TYPE}, jaccard double"
        return tiles.applyInArrow(lambda tile: _all_edges(tile, ratio), schema)

    def _entries(self, sets: DataFrame, *extra_columns: str) -> DataFrame:
        """Build the inverted index entries, one row per set and ``bucket``.

        A bucket represents ``worth`` shingles, the last of which is at ``position``. A set small
        enough to match on one shared shingle cannot use subsets, so it is treated as heavy. Light
        sets whose size could match a heavy set are also added to the single-shingle lists.
        """
        num = self.ratio.numerator
        denom = self.ratio.denominator
        tiny_size = denom // num
        sets = sets.withColumn(
            "heavy", F.expr(f"size > {self.boundary} OR size <= {tiny_size}")
        )
        may_match_heavy = f"heavy OR size * {denom} > {self.boundary * num} OR size * {num} <= {tiny_size * denom}"
        columns = ["set_id", "size", "heavy", *extra_columns]
        shingle_entries = (
            sets.filter(may_match_heavy)
            .selectExpr(*columns, "n_private", "posexplode(prefix) AS (first, bucket)")
            .selectExpr(
                *columns, "bucket", "n_private + first AS position", "1 AS worth"
            )
        )
        subset_entries = (
            sets.filter("NOT heavy")
            .selectExpr("*", "posexplode(prefix) AS (second, later)")
            .selectExpr("*", "explode(slice(prefix, 1, second)) AS earlier")
            .selectExpr(
                *columns,
                "xxhash64(earlier, later)",
                "n_private + second",
                f"{_PREFIX_OVERLAP}",
            )
        )
        return shingle_entries.union(subset_entries)

    def _needed_overlap(self) -> str:
        num = self.ratio.numerator
        divisor = self.ratio.numerator + self.ratio.denominator
        return f"((a.size + b.size) * {num} + {divisor - 1}) div {divisor}"

    def _may_link(self) -> Column:
        """Build the length and positional filters for either of the first two shared shingles."""
        max_overlap = (
            f"least(a.size - a.position, b.size - b.position) + {_PREFIX_OVERLAP - 1}"
        )
        return F.expr(
            f"least(a.size, b.size, {max_overlap}) >= {self._needed_overlap()}"
        )

    def _pairs_with_centres(self) -> DataFrame:
        """Pair each set with at most one candidate: the most frequent centre of its buckets.

        The centre of a bucket is the member with the fewest rarer shingles.
        """
        entries = self._entries(self.sets).select(
            "bucket", F.struct("position", "size", "set_id").alias("a")
        )
        centres = entries.groupBy("bucket").agg(
            F.min("a").alias("b"), F.count("*").alias("n")
        )
        joined = join_lookup(
            entries, centres.filter("n > 1"), ["bucket"], spread_by=["a"]
        )
        pair_counts = (
            joined.filter(self._may_link() & F.expr("a.set_id != b.set_id"))
            .groupBy(
                F.col("a.set_id").alias("first"), F.col("b.set_id").alias("second")
            )
            .count()
        )
        return pair_counts.groupBy("first").agg(
            F.expr("max_by(second, (count, second)) AS second")
        )

    def _undecided_entries(self, labelled_sets: DataFrame) -> DataFrame:
        """Return the entries of buckets that span multiple components.

        ``team`` is the component label: sets that share it are already connected and need no
        comparison. The added ``main`` column is the most frequent label in each bucket.
        """
        bitmap_columns = {
            f"bits{index}": F.col("bitmap")[index] for index in range(BITMAP_WIDTH)
        }
        entries = self._entries(
            labelled_sets.withColumns(bitmap_columns), "team", *bitmap_columns
        )
        mixed_buckets = (
            entries.groupBy("bucket", "team")
            .count()
            .groupBy("bucket")
            .agg(
                F.expr("max_by(team, (count, team)) AS main"),
                F.expr("count(*) AS teams"),
                F.expr(f"ceil(sum(count) / {BLOCK_ENTRIES}) AS blocks"),
            )
            .filter("teams > 1")
        )
        hot_keys = HotKeys(self._entries(self.sets), ["bucket"])
        return join_lookup(
            entries,
            mixed_buckets.drop("teams"),
            ["bucket"],
            spread_by=["set_id"],
            hot=hot_keys,
        )

    def _pairs_across_teams(self, entries: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs with sufficient prefix overlap.

        At least one set in each pair is outside the bucket's ``main`` component, so only those
        entries probe the bucket. Large buckets are salted into blocks that are probed in parallel.
        """
        hamming_distance = " + ".join(
            f"bit_count(a.bits{i} ^ b.bits{i})" for i in range(BITMAP_WIDTH)
        )
        join_condition = self._may_link() & F.expr(
            f"""a.bucket = b.bucket AND a.block = b.block AND (b.team = b.main OR a.team < b.team)
            AND (a.heavy OR b.heavy OR a.worth = {_PREFIX_OVERLAP})
            AND {hamming_distance} <= a.size + b.size - 2 * ({self._needed_overlap()})"""
        )
        explode_blocks = "explode(sequence(0, blocks - 1)) AS block"
        probe_entries = entries.filter("team != main").selectExpr("*", explode_blocks)
        salted_entries = entries.selectExpr(
            "*", "pmod(xxhash64(set_id), blocks) AS block"
        )
        joined = probe_entries.alias("a").join(
            salted_entries.alias("b"), join_condition
        )
        pairs = joined.groupBy(
            F.least("a.set_id", "b.set_id").alias("first"),
            F.greatest("a.set_id", "b.set_id").alias("second"),
        ).agg(
            F.expr(
                f"sum(a.worth) >= least({_PREFIX_OVERLAP}, min({self._needed_overlap()})) AS enough"
            )
        )
        return pairs.filter("enough").drop("enough")

    def _spanning(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs and return spanning edges, at most one per set and tile."""
        ratio = self.ratio
        schema = f"node {NODE_TYPE}, root {NODE_TYPE}"
        return self._tiles(pairs).applyInArrow(
            lambda tile: _spanning_edges(tile, ratio), schema
        )

    def _tiles(self, pairs: DataFrame) -> GroupedData:
        """Join candidate pairs to their full shingle sets and group by tile for verification.

        A pair's tile is determined by the shards of its two sets. A tile holds at most two shards,
        and each set is shuffled to it only once, regardless of how many pairs it has there.
        """
        shard_ids = {
            side: F.pmod(F.xxhash64(side), F.lit(self.cells))
            for side in ("first", "second")
        }
        tile_members = (
            pairs.withColumn(
                "tile", shard_ids["first"] * self.cells + shard_ids["second"]
            )
            .selectExpr(
                "tile", "stack(2, first, second, second, NULL) AS (set_id, partner)"
            )
            .groupBy("set_id", "tile")
            .agg(F.collect_list("partner").alias("partners"))
        )
        full_sets = self.sets.select("set_id", "node", "shingles")
        return tile_members.join(full_sets, "set_id").groupBy("tile")


def _find_verified_pairs(tile: pa.Table, ratio: Fraction) -> np.ndarray:
    """Return similar pairs as four arrays: left row, right row, intersection size, union size."""
    shingles, offsets = unpack_binary_column(tile["shingles"], "<u8")
    sets = np.split(shingles, offsets[1:-1])
    row_by_set_id = {
        set_id: row for row, set_id in enumerate(tile["set_id"].to_pylist())
    }
    edges = array("q")
    for left_row, (left, candidate_ids) in enumerate(zip(sets, tile["partners"])):
        for right_row in map(row_by_set_id.get, candidate_ids.as_py()):
            right = sets[right_row]
            overlap = np.count_nonzero(
                left.take(left.searchsorted(right), mode="clip") == right
            )
            union_size = len(left) + len(right) - overlap
            if overlap * ratio.denominator >= union_size * ratio.numerator:
                edges.extend((left_row, right_row, overlap, union_size))
    return np.array(edges, np.int64).reshape(-1, 4).T


def _all_edges(tile: pa.Table, ratio: Fraction) -> pa.Table:
    left_rows, right_rows, overlaps, union_sizes = _find_verified_pairs(tile, ratio)
    node = tile["node"].take(left_rows)
    other = tile["node"].take(right_rows)
    return pa.table({"node": node, "other": other, "jaccard": overlaps / union_sizes})


def _spanning_edges(tile: pa.Table, ratio: Fraction) -> pa.Table:
    roots = local_component_roots(len(tile), *_find_verified_pairs(tile, ratio)[:2])
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "node": tile["node"].take(non_roots),
            "root": tile["node"].take(roots[non_roots]),
        }
    )
