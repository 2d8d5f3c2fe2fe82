"""Pack documents into training sequences using best-two-fit (Friesen and Langston, 1991).

:func:`split_into_pieces` tokenizes and splits documents, :func:`pack_pieces` assigns each piece a
sequence and offset, and :func:`assemble_sequences` concatenates the token ids of each sequence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gradelake.llm.batches import to_binary_column, lengths_to_offsets
from gradelake.llm.columns import nest_row, sanitize_utf8, unnest_row
from gradelake.llm.tokenization import Vocabulary, encode_batches
from gradelake.llm.workspace import materialize_for_application

DEFAULT_SEQUENCE_LENGTH = 1024

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, splitting it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` within the document, ``length``, and
    ``ids`` as little-endian uint32. Every piece except a document's first is full, so the end of
    the document has full context. A null or empty text yields one piece holding only the end token.
    Rows with a null or duplicate ``doc_id`` each yield their own pieces. Other columns are ignored.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in encode_batches(vocabulary, batches):
            piece_counts = -(-np.diff(offsets) // capacity)
            rows = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = (
                np.arange(len(rows)) - lengths_to_offsets(piece_counts)[rows]
            )
            bounds = np.append(
                0,
                offsets[rows + 1] - (piece_counts[rows] - 1 - piece_indices) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": bounds[:-1] - offsets[rows],
                    "length": np.diff(bounds),
                    "ids": to_binary_column(token_ids.astype("<u4"), bounds),
                }
            )

    return documents.select(F.col("doc_id").cast("long"), sanitize_utf8()).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH, pool_size: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    The job fails if a ``length`` is null or outside 1 to ``capacity``. Pieces in a sequence are
    contiguous from offset 0. Rows are hash-partitioned into pools of about ``pool_size`` that are
    packed independently, so each pool has the corpus's length distribution and fits in one task.
    Duplicate rows are packed separately and distributed across pools like any other rows.
    """
    length = F.col("length").cast("long")
    length_error = F.raise_error(
        F.lit(f"A piece must have a length from 1 to {capacity}.")
    )
    rows = materialize_for_application(
        nest_row(
            pieces,
            size=F.when(length.between(1, capacity), length).otherwise(length_error),
            lot=F.xxhash64(F.monotonically_increasing_id()),
        )
    )
    n_pools = max(1, -(-rows.count() // pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        order = np.argsort(pool["lot"])
        bin_ids, offsets = best_two_fit(pool["size"].take(order).to_pylist(), capacity)
        inverse_order = np.argsort(order)
        sequence_ids = bin_ids[inverse_order] * n_pools + pool["pool"][0].as_py()
        return pa.table(
            {
                "row": pool["row"],
                "sequence_id": sequence_ids,
                "offset": offsets[inverse_order],
            }
        )

    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    pools = rows.withColumn("pool", F.pmod("lot", F.lit(n_pools))).groupBy("pool")
    packed = pools.applyInArrow(
        pack_pool, StructType([rows.schema["row"], *placement_fields])
    )
    return unnest_row(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    A trainer needs the offsets to mask attention across document boundaries.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return the bin id and offset of each item.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then swapped
    for the best-fitting pair of unpacked items, if that wastes less space. As in the paper, each of
    the two must be at least a sixth of the capacity, since later bins need the shorter items to
    fill their gaps. A bin's only item is never swapped, as it would just be alone in a later bin.
    """
    unpacked = _UnpackedItemIndex(lengths, capacity)
    bin_ids = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    bin_id = 0
    while unpacked.longest(capacity):
        items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        shortest = lengths[items[-1]]
        if len(items) > 1 and (
            pair := unpacked.best_pair(shortest + 1, shortest + free_space)
        ):
            unpacked.put(items.pop(), shortest)
            items.extend(map(unpacked.take, pair))
        offset = 0
        for item in items:
            bin_ids[item], offsets[item] = bin_id, offset
            offset += lengths[item]
        bin_id += 1
    return bin_ids, offsets


class _UnpackedItemIndex:
    """Index of unpacked items by length, with bitsets of the available lengths for fast lookups."""

    def __init__(self, lengths: Sequence[int], capacity: int) -> None:
        self._capacity = capacity
        self._items: defaultdict[int, list[int]] = defaultdict(list)
        self._present = self._mirrored = 0
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            self._flip(length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            self._flip(length)
        return self._items[length].pop()

    def longest(self, limit: int) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        return (self._present >> 1 & (1 << limit) - 1).bit_length()

    def best_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the two available lengths with the largest sum in the inclusive range, or None.

        Each must be at least a sixth of the capacity. Ties go to the most balanced pair.
        """
        for total in range(max_total, min_total - 1, -1):
            half = total // 2
            if total == 2 * half and len(self._items[half]) < 2:
                half -= 1
            pair_mask = (
                self._present
                & self._mirrored >> (self._capacity - total)
                & (2 << half) - 1
            )
            shorter = pair_mask.bit_length() - 1
            if 6 * shorter >= self._capacity:
                return total - shorter, shorter
        return None

    def _flip(self, length: int) -> None:
        self._present ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)
