"""Executor-side helpers for processing Arrow record batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to roughly ``max_bytes`` of ``text`` each, without splitting oversized texts."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        for start, end in pairwise([*run_starts(slice_ids), len(sizes)]):
            yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment as a 64-bit value, or 0 for an empty segment."""
    return _reduce_segments(np.add, values, offsets)


def segment_maxima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum of each segment as a 64-bit value, or 0 for an empty segment."""
    return _reduce_segments(np.maximum, values, offsets)


def _reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    result = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    result[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], dtype=result.dtype
    )
    return result


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment's bytes into one binary value, which Spark transfers without parsing."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_binary_column(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column, which must not contain nulls."""
    column = _combine_chunks(column).cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``n`` has ``distinct[index[offsets[n]:offsets[n + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool) -> TokenizedTexts:
    """Split texts on ASCII whitespace. ``lower`` lowercases only A-Z. Nulls yield no words."""
    trimmed = pc.ascii_trim_whitespace(_combine_chunks(texts))
    trimmed = pc.ascii_lower(trimmed) if lower else trimmed
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(word_counts)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
