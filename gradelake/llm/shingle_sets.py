"""Shingle sets for distinct texts, with the rarest shingles selected for prefix filtering.

Document frequencies are computed over the whole corpus. Each shard pre-aggregates its shingles,
sends every reducer one packed block of keys and counts, and receives the totals in the same order.
A shingle is therefore shuffled as about five bytes, and only once per shard however common it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.llm.batches import (
    to_binary_column,
    unpack_binary_column,
    hash_words,
    to_list_column,
    lengths_to_offsets,
    run_starts,
    splitmix64_finalize,
    segment_sums,
    split_words,
)
from gradelake.llm.linking import NODE_TYPE
from gradelake.llm.shards import with_shards

BITMAP_WIDTH = 8

_SETS_SCHEMA = f"""set_id long, node {NODE_TYPE}, checksum long, size long, n_private long, prefix array<long>,
    frequencies array<long>, bitmap array<long>, shingles binary"""
_UINT32_MAX = np.iinfo(np.uint32).max


def build_shingle_sets(
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    overlap: int,
    shard_bytes: int,
) -> DataFrame:
    """Build a shingle set per row of ``set_id``, ``node``, ``checksum``, ``text`` and ``n_bytes``.

    With shingles sorted by ascending frequency, two sets that meet the similarity ``threshold``
    share ``overlap`` of their leading shingles. ``n_private`` of the leading shingles occur in no
    other text; the rest form the ``prefix``, with their ``frequencies``. Most sets have a prefix
    too short to match any other set; these get an empty prefix and retain only their ``size``.
    Candidate sets also retain their sorted ``shingles`` and a ``bitmap`` in which each shingle
    flips one bit.
    """
    sharded_df, n_shards = with_shards(
        texts, F.col("n_bytes"), F.xxhash64("set_id"), shard_bytes
    )
    processor = _ShardProcessor(shingle_words, threshold, overlap, n_shards)
    blocks_df = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: processor.count(shard),
        "part long, shard long, keys binary, counts binary",
    )
    totals_df = blocks_df.groupBy("part").applyInArrow(
        _sum_shingle_counts, "part long, shard long, totals binary"
    )
    cogrouped = sharded_df.groupBy("shard").cogroup(totals_df.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, global_counts: processor.describe(shard, global_counts),
        _SETS_SCHEMA,
    )


def shingle_hashes(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
    unique_words, word_ids, offsets = split_words(texts, lower=True)
    word_hashes = hash_words(unique_words)[word_ids]
    lengths = np.diff(offsets)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(word_hashes))
    hashes = np.zeros_like(word_hashes)
    for step in range(shingle_words):
        np.copyto(
            hashes,
            splitmix64_finalize(hashes + np.roll(word_hashes, -step)),
            where=remaining > step,
        )
    is_start = remaining >= shingle_words
    is_start[offsets[:-1][lengths > 0]] = True
    hashes = hashes[is_start]
    offsets = lengths_to_offsets(segment_sums(is_start, offsets))

    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = np.zeros(len(hashes), bool)
    is_first[run_starts(hashes)] = is_first[offsets[:-1][lengths > 0]] = True
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


@dataclass(frozen=True)
class _ShardProcessor:
    shingle_words: int
    ratio: Fraction
    overlap: int
    parts: int

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        """Pack a reducer id and 32 hash bits into each key. Collisions only inflate frequencies."""
        return ((shingles >> 32) % self.parts << 32) | (shingles & _UINT32_MAX)

    def count(self, shard: pa.Table) -> pa.Table:
        keys = np.sort(self._keys(shingle_hashes(shard["text"], self.shingle_words)[0]))
        starts = run_starts(keys)
        keys, counts = keys[starts], np.diff(starts, append=len(keys))
        block_offsets = np.append(run_starts(keys >> 32), len(keys))
        return pa.table(
            {
                "part": (keys[block_offsets[:-1]] >> 32).astype(np.int64),
                "shard": pa.repeat(shard["shard"][0], len(block_offsets) - 1),
                "keys": to_binary_column(keys.astype("<u4"), block_offsets),
                "counts": to_binary_column(counts.astype("<u4"), block_offsets),
            }
        )

    def describe(self, shard: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles, offsets = shingle_hashes(shard["text"], self.shingle_words)
        totals, _ = unpack_binary_column(global_counts.sort_by("part")["totals"], "<u4")
        frequencies = totals[np.unique(self._keys(shingles), return_inverse=True)[1]]

        sizes = np.diff(offsets)
        n_private = segment_sums(frequencies == 1, offsets)
        max_unmatched = (
            sizes
            * (self.ratio.denominator - self.ratio.numerator)
            // self.ratio.denominator
        )
        is_candidate = (n_private <= max_unmatched) & (sizes > 0)
        prefix_sizes = is_candidate * (
            np.minimum(max_unmatched + self.overlap, sizes) - n_private
        )
        prefix_chunks = [np.empty(0, np.int64)]
        bitmaps = [np.empty(0, np.uint8)]
        for row in np.flatnonzero(is_candidate):
            row_slice = slice(offsets[row], offsets[row + 1])
            order = np.argsort(frequencies[row_slice], kind="stable")
            prefix_chunks.append(
                row_slice.start + order[n_private[row] :][: prefix_sizes[row]]
            )
            bits = shingles[row_slice].view(np.int64) % (64 * BITMAP_WIDTH)
            bitmaps.append(
                np.packbits(np.bincount(bits, minlength=64 * BITMAP_WIDTH) & 1)
            )

        prefix_indices = np.concatenate(prefix_chunks)
        prefix_offsets = lengths_to_offsets(prefix_sizes)
        bitmap = np.concatenate(bitmaps).view(np.int64)
        return pa.table(
            {
                **{name: shard[name] for name in ("set_id", "node", "checksum")},
                "size": sizes,
                "n_private": n_private,
                "prefix": to_list_column(
                    shingles[prefix_indices].view(np.int64), prefix_offsets
                ),
                "frequencies": to_list_column(
                    frequencies[prefix_indices].astype(np.int64), prefix_offsets
                ),
                "bitmap": to_list_column(
                    bitmap, lengths_to_offsets(is_candidate * BITMAP_WIDTH)
                ),
                "shingles": to_binary_column(
                    shingles[np.repeat(is_candidate, sizes)],
                    lengths_to_offsets(is_candidate * sizes),
                ),
            }
        )


def _sum_shingle_counts(blocks: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary_column(blocks["keys"], "<u4")
    counts, _ = unpack_binary_column(blocks["counts"], "<u4")
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.minimum(np.bincount(key_indices, counts), _UINT32_MAX).astype("<u4")[
        key_indices
    ]
    return blocks.select(["part", "shard"]).append_column(
        "totals", to_binary_column(totals, offsets)
    )
