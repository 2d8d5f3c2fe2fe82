"""Near-duplicate embedding detection using RaBitQ binary codes (Gao and Long, 2024).

Each vector is normalized, randomly rotated, and quantized to the signs of its coordinates plus a
correction factor, its inner product with that code. The inner product of another vector with the
code, divided by the factor, is an unbiased estimate of their cosine similarity with a known error
bound. Only pairs whose confidence bound reaches the threshold are recomputed in double precision.

Vectors are compared in *tiles* of at most two blocks, so a label never has to fit in one task. Each
tile emits a link count and one edge per vector instead of every matching pair. Tiling alone is
quadratic in the size of a label, so each label is also bucketed with multi-table random-hyperplane
locality-sensitive hashing (LSH), tuned to minimize the number of tiles per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradelake.llm.batches import to_binary_column, unpack_binary_column, to_list_column
from gradelake.llm.columns import nest_row, row_key, unnest_row
from gradelake.llm.linking import (
    NODE_TYPE,
    find_component_roots,
    local_component_roots,
    node_id,
)
from gradelake.llm.workspace import Workspace, materialize_for_application
from gradelake.operators.joins import join_lookup

_VALID_EMBEDDING_SQL = """row.label IS NOT NULL AND exists(row.embedding, x -> x != 0)
    AND forall(row.embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_CODE_FIELDS = "code binary, factor double, cells array<long>"
_CODE_ALIGNMENT = 64
_MAX_PLANES = 40
_MAX_EXACT_BATCH_VALUES = 1 << 20
_ROUNDING_TOLERANCE = 1e-4


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    miss_probability: float = 1e-6,
    block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``, ``label``) rows by cosine similarity within each label.

    Pairs below the threshold are never linked. Regardless of input size, a pair at or above it is
    missed with probability at most ``miss_probability`` over the choice of ``seed``.

    Returns all input rows and columns, plus ``n_links`` (the number of links to other rows),
    ``component_id`` (the lowest id in the connected component) and ``kept`` (whether the row has
    that id). A row has no links if its label is null, or if its vector is null, empty, all zeros or
    contains a null, NaN or infinity. Vectors of different lengths are never linked. Duplicate rows
    link to each other. Null ids sort last, so a row with a null id is kept only if every id in its
    component is null.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError("The threshold and the miss probability lie between 0 and 1.")
    candidate_filter = CandidateFilter(threshold, miss_probability, block_size, seed)
    rows = nest_row(
        vectors,
        node=row_key("vec_id", F.xxhash64("label", "embedding")),
        checksum=F.hash("label", "embedding"),
    )
    rows = rows.withColumn(
        "content", F.when(F.expr(_VALID_EMBEDDING_SQL), F.col("node.content"))
    )
    with Workspace() as workspace:
        unique_vectors = workspace.store(_deduplicate_vectors(rows))
        encoded = workspace.store(_encode_vectors(unique_vectors, candidate_filter))
        tiles = _tiles(encoded, block_size).groupBy(
            "scope", "table", "cell", "low", "high"
        )
        links = workspace.store(
            tiles.applyInArrow(
                lambda tile: candidate_filter.link(tile),
                f"node {NODE_TYPE}, root {NODE_TYPE}, n long",
            )
        )
        roots = find_component_roots(
            links.filter("node != root").select("node", "root")
        )
        degrees = links.groupBy("node").agg(F.sum("n").alias("n"))
        link_summary = materialize_for_application(
            unique_vectors.join(degrees, "node", "left")
            .join(roots, "node", "left")
            .selectExpr(
                "node.content",
                "checksum",
                "copies - 1 + nvl(n, 0) AS n",
                "nvl(root, node) AS root",
            )
        )
    rows = join_lookup(
        rows, link_summary, ["content", "checksum"], "left", spread_by=["node"]
    )
    component_id = node_id(F.coalesce("root", "node"))
    return unnest_row(
        rows,
        n_links=F.coalesce("n", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("row.vec_id")),
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Deduplicate by label and vector, adding a ``copies`` count and the comparison ``scope``."""
    return (
        rows.filter("content IS NOT NULL")
        .groupBy("row.label", "row.embedding", "content", "checksum")
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"))
        .withColumn("scope", F.struct("label", F.size("embedding").alias("dimensions")))
        .drop("label", "content")
    )


def _encode_vectors(
    unique_vectors: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    scope_sizes = unique_vectors.groupBy("scope").agg(F.count("*").alias("peers"))
    rows = join_lookup(
        unique_vectors.drop("checksum"), scope_sizes, ["scope"], spread_by=["node"]
    )
    schema = StructType([*rows.schema, *StructType.fromDDL(_CODE_FIELDS)])
    return rows.mapInArrow(
        lambda batches: candidate_filter.encode(batches), schema
    ).drop("peers")


def _tiles(encoded: DataFrame, block_size: int) -> DataFrame:
    """Split LSH buckets into blocks and replicate each vector to every block pair containing it."""
    bucket_keys = ["scope", "table", "cell"]
    bucketed = encoded.select("*", F.posexplode("cells").alias("table", "cell"))
    bucket_sizes = bucketed.groupBy(*bucket_keys).count().filter("count > 1")
    n_blocks = F.ceil(F.col("count") / block_size)
    return (
        join_lookup(bucketed, bucket_sizes, bucket_keys, spread_by=["node"])
        .withColumn("cells", F.slice("cells", 1, F.col("table")))
        .withColumn("block", F.pmod(F.xxhash64("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("count", "other")
    )


@dataclass(frozen=True)
class CandidateFilter:
    """Filters candidate pairs with RaBitQ and LSH, each allowed half of the miss probability."""

    threshold: float
    miss_probability: float
    block_size: int
    seed: int
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, repr=False, compare=False
    )

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Pad to a multiple of 64 dimensions and apply a shared, uniformly random rotation."""
        dimensions = unit_vectors.shape[1]
        if dimensions not in self._rotations:
            n_bits = -(-dimensions // _CODE_ALIGNMENT) * _CODE_ALIGNMENT
            gaussian = np.random.default_rng([self.seed, dimensions]).normal(
                size=(n_bits, dimensions)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dimensions] = (q * np.sign(np.diag(r))).T
        return unit_vectors @ self._rotations[dimensions]

    def quantize(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed binary code and correction factor of each unit vector."""
        rotated = self.rotate(unit_vectors)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1), factors

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Return an unbiased cosine similarity estimate for every (code, unit vector) pair."""
        signs = np.unpackbits(codes, axis=1) * 2.0 - 1
        corrected = signs / (factors * math.sqrt(signs.shape[1]))[:, None]
        return (
            corrected.astype(np.float32)
            @ self.rotate(unit_vectors).astype(np.float32).T
        )

    def margins(self, factors: np.ndarray, n_bits: int) -> np.ndarray:
        """Return a confidence bound on how far a true match's estimate falls below the threshold.

        The error is the product of the sine of the pair's angle, sqrt(1 - factor^2) / factor, and
        one coordinate of a random unit vector. That coordinate exceeds z / sqrt(n_bits - 1) with
        probability at most exp(-z^2 / 2).
        """
        coordinate_bound = math.sqrt(
            -2 * math.log(self.miss_probability / 2) / (n_bits - 1)
        )
        error_scale = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
        return (
            math.sqrt(1 - self.threshold**2) * error_scale * coordinate_bound
            + _ROUNDING_TOLERANCE
        )

    def division(self, n_vectors: int) -> tuple[int, int]:
        """Return the (hyperplanes per table, table count) that minimizes tiles per vector."""
        same_side_probability = 1 - math.acos(self.threshold) / math.pi

        def count_required_tables(n_planes: int) -> int:
            if (collision_probability := same_side_probability**n_planes) == 1:
                return 1
            return math.ceil(
                math.log(self.miss_probability / 2) / math.log1p(-collision_probability)
            )

        def estimate_tiles_per_vector(n_planes: int) -> float:
            return count_required_tables(n_planes) * max(
                1, n_vectors / 2**n_planes / self.block_size
            )

        n_planes = min(range(_MAX_PLANES + 1), key=estimate_tiles_per_vector)
        return n_planes, count_required_tables(n_planes)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each vector's binary code, correction factor, and bucket in every LSH table."""
        for batch in batches:
            scope_sizes, inverse = np.unique(batch["peers"], return_inverse=True)
            lsh_params = np.array([self.division(size) for size in scope_sizes])[
                inverse
            ]
            shapes = np.column_stack(
                [pc.list_value_length(batch["embedding"]), lsh_params]
            )
            for shape in np.unique(shapes, axis=0):
                dimensions, n_planes, n_tables = shape
                group = batch.filter((shapes == shape).all(axis=1))
                unit_vectors = _l2_normalize(group["embedding"])
                codes, factors = self.quantize(unit_vectors)
                rng = np.random.default_rng([self.seed, *shape])
                hash_bits = (
                    unit_vectors @ rng.normal(size=(dimensions, n_tables * n_planes))
                    > 0
                )
                buckets = hash_bits.reshape(len(group), n_tables, n_planes) @ (
                    1 << np.arange(n_planes)
                )
                offsets = np.arange(len(group) + 1)
                yield (
                    group.append_column(
                        "code",
                        to_binary_column(codes.ravel(), offsets * codes.shape[1]),
                    )
                    .append_column("factor", pa.array(factors))
                    .append_column(
                        "cells", to_list_column(buckets.ravel(), offsets * n_tables)
                    )
                )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the tile-local link count and component root of each linked vector."""
        unit_vectors = _l2_normalize(tile["embedding"])
        blocks = tile["block"].to_numpy()
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        code_indices = np.flatnonzero(blocks == low)
        query_indices = np.flatnonzero(blocks == high)
        codes = unpack_binary_column(tile["code"], "u1")[0].reshape(len(tile), -1)[
            code_indices
        ]
        factors = tile["factor"].to_numpy()[code_indices]
        cutoffs = self.threshold - self.margins(factors, 8 * codes.shape[1])
        is_candidate = (
            self.estimate(codes, factors, unit_vectors[query_indices])
            >= cutoffs[:, None]
        )
        pairs = np.flatnonzero(
            np.triu(is_candidate, 1) if low == high else is_candidate
        )

        earlier_buckets = (
            pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
        )
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        batch_size = max(
            1,
            _MAX_EXACT_BATCH_VALUES
            // (unit_vectors.shape[1] + earlier_buckets.shape[1]),
        )
        for start in range(0, len(pairs), batch_size):
            rows, columns = np.divmod(
                pairs[start : start + batch_size], len(query_indices)
            )
            left = code_indices[rows]
            right = query_indices[columns]
            # Count a pair only in the first LSH table where it shares a bucket.
            is_match = (earlier_buckets[left] != earlier_buckets[right]).all(axis=1)
            is_match &= (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= self.threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots = local_component_roots(len(tile), roots[left], roots[right])[roots]
        linked_indices = np.flatnonzero(degrees)
        node = tile["node"].take(linked_indices)
        root = tile["node"].take(roots[linked_indices])
        return pa.table({"node": node, "root": root, "n": degrees[linked_indices]})


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)
