"""Deduplicate passages by hashing text segments.

Texts are split into lines or paragraphs, which are normalized and hashed. Segments are grouped by
digest across the corpus. The earliest occurrence is kept and the rest are removed from their texts.

A passage pasted into the middle of a line changes that line's digest and would be missed. To catch
these, texts also yield *anchored* segments: fixed-length word n-grams with content-defined start
positions (winnowing; Schleimer et al., 2003). Identical passages therefore yield identical segments
regardless of position. Both kinds of segment go through the same aggregation.

Only the earliest occurrence of each digest is joined back to its document. Even a passage shared by
a third of the corpus is reduced to one row per task before the shuffle, and one row after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.batches import (
    unpack_binary_column,
    slice_batches,
    hash_words,
    lengths_to_offsets,
    run_starts,
    splitmix64_finalize,
    split_words,
)
from gradelake.llm.columns import nest_row, sanitize_utf8, document_key, unnest_row
from gradelake.llm.workspace import materialize_for_application

_NEWLINES_BY_UNIT = {"line": 1, "paragraph": 2}
_BATCH_BYTES = 1 << 20
_ANCHOR_WORDS = 3
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class SegmentationConfig:
    """Settings for splitting texts into segments.

    ``kind`` selects lines or paragraphs separated by blank lines. Those shorter than ``min_words``
    are skipped, since they repeat by chance or as markup. Any repeated passage of ``passage_words``
    words is guaranteed to contain an anchored segment of ``anchored_words`` words, and at most
    ``passage_words - anchored_words`` words can remain at either end. Set ``passage_words`` to None
    to match only whole lines or paragraphs.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_words: int = 20
    passage_words: int | None = 50
    anchored_words: int = 36

    def __post_init__(self) -> None:
        if self.kind not in _NEWLINES_BY_UNIT:
            raise ValueError(
                f"A unit is one of {list(_NEWLINES_BY_UNIT)}, not {self.kind!r}."
            )
        if (
            self.passage_words
            and not _ANCHOR_WORDS <= self.anchored_words <= self.passage_words
        ):
            raise ValueError(
                f"anchored_words lies between {_ANCHOR_WORDS} and passage_words."
            )


def remove_repeated_passages(
    documents: DataFrame,
    config: SegmentationConfig = SegmentationConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove all but the earliest occurrence of each segment in the corpus.

    Occurrences are ordered by ``rank`` if given, then ``doc_id`` (both ascending, nulls last), then
    position in the text. Segments are compared by a 96-bit digest of their words after Unicode NFKC
    normalization, lowercasing and punctuation removal.

    Returns every input row and column, with ``text`` deduplicated, plus ``removed_spans``:
    half-open code point ranges in the original text, each including the whitespace on one side.
    Null and empty texts are unchanged, and there is no limit on text length. Rows with the same
    rank, id and text count as one document and get the same result; other ties are broken by a hash
    of the text.
    """
    rank_columns = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    key = F.struct(*rank_columns, document_key().alias("key"))
    texts = documents.select(key.alias("document"), sanitize_utf8())

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BATCH_BYTES):
            segments = _find_segments(batch["text"], config)
            yield pa.record_batch(
                {
                    "digest": segments.digest,
                    "checksum": segments.checksum,
                    "document": batch["document"].take(segments.row),
                    "unit": (
                        np.arange(len(segments.row)) - segments.offsets[segments.row]
                    ).astype(np.int32),
                }
            )

    @F.arrow_udf("text string, spans array<struct<start: long, end: long>>")
    def remove_duplicates(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text, kept_segments in columns:
            batches = slice_batches(
                [pa.record_batch({"text": text, "kept": kept_segments})], _BATCH_BYTES
            )
            yield pa.concat_arrays(
                [_remove_duplicate_segments(batch, config) for batch in batches]
            )

    key_type = texts.schema["document"].dataType.simpleString()
    kept_segments = materialize_for_application(
        texts.mapInArrow(
            hash_segments, f"digest long, checksum int, document {key_type}, unit int"
        )
        .groupBy("digest", "checksum")
        .agg(F.min(F.struct("document", "unit")).alias("first"))
        .groupBy("first.document")
        .agg(F.collect_list("first.unit").alias("kept"))
    )
    rows = nest_row(documents, document=key).join(kept_segments, "document", "left")
    rows = rows.withColumn(
        "cut", remove_duplicates.asNondeterministic()(sanitize_utf8("row.text"), "kept")
    )
    text = F.coalesce("cut.text", "row.text")
    return unnest_row(rows, text=text, removed_spans=F.col("cut.spans"))


class _Segments(NamedTuple):
    """The segments of a batch in text order, each with its row index, word range and digest.

    ``offsets`` delimits the segments of each row. Word ``n`` is ``data[begins[n]:ends[n]]``.
    """

    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    digest: np.ndarray
    checksum: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def _find_segments(texts: pa.Array, config: SegmentationConfig) -> _Segments:
    data, text_offsets = unpack_binary_column(texts.fill_null(""), "u1")
    distinct_words, word_indices, word_offsets = split_words(texts, lower=False)
    word_hashes = hash_words(_normalize_words(distinct_words))[word_indices]
    rows = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    byte_starts, byte_ends = _word_bounds(data, text_offsets)

    newline_counts = np.diff(
        np.searchsorted(np.flatnonzero(data == ord("\n")), byte_starts), prepend=0
    )
    is_segment_start = (newline_counts >= _NEWLINES_BY_UNIT[config.kind]) | (
        np.diff(rows, prepend=-1) > 0
    )
    bounds = np.append(np.flatnonzero(is_segment_start), len(word_hashes))
    is_long_enough = np.diff(bounds) >= config.min_words
    starts = bounds[:-1][is_long_enough]
    ends = bounds[1:][is_long_enough]
    if config.passage_words:
        anchors = _select_anchors(word_hashes, rows, config)
        starts = np.append(starts, anchors)
        ends = np.append(ends, anchors + config.anchored_words)
    # Deduplicate ranges: a line that coincides with an anchored segment must not count as a repeat.
    ranges = np.sort(starts * (len(word_hashes) + 1) + ends)
    starts, ends = np.divmod(ranges[run_starts(ranges)], len(word_hashes) + 1)

    term_offsets = lengths_to_offsets(ends - starts)
    positions = np.arange(term_offsets[-1]) - np.repeat(
        term_offsets[:-1], ends - starts
    )
    terms = splitmix64_finalize(
        word_hashes[np.repeat(starts, ends - starts) + positions]
        + positions.view(np.uint64)
    )
    digest = np.add.reduceat(terms, term_offsets[:-1]).view(np.int64)
    checksum = (np.bitwise_xor.reduceat(terms, term_offsets[:-1]) >> 32).astype(
        np.int32
    )
    offsets = np.searchsorted(starts, word_offsets)
    return _Segments(
        rows[starts], starts, ends, digest, checksum, offsets, byte_starts, byte_ends
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Apply NFKC normalization, lowercase and strip punctuation.

    Punctuation-only words are not stripped, so horizontal rules and tables do not all hash alike.
    """
    lowercased = pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))
    stripped = pc.replace_substring_regex(lowercased, r"\pP+", "")
    return pc.if_else(pc.equal(stripped, ""), lowercased, stripped)


def _word_bounds(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def _select_anchors(
    word_hashes: np.ndarray, rows: np.ndarray, config: SegmentationConfig
) -> np.ndarray:
    """In each window of ``passage_words``, select the minimum-hash start at which a segment fits.

    Texts at least that long also get a segment at each end, so exact copies are removed entirely.
    """
    n_windows = len(word_hashes) - config.passage_words + 1
    if n_windows < 1:
        return np.empty(0, np.int64)
    ngram_hashes = np.zeros_like(word_hashes)
    for shift in range(_ANCHOR_WORDS):
        ngram_hashes = splitmix64_finalize(ngram_hashes + np.roll(word_hashes, -shift))
    candidates = sliding_window_view(
        ngram_hashes, config.passage_words - config.anchored_words + 1
    )
    anchors = np.arange(n_windows) + candidates[:n_windows].argmin(axis=1)
    valid_windows = np.flatnonzero(rows[:n_windows] == rows[-n_windows:])
    anchors = anchors[valid_windows]
    text_starts = run_starts(rows[valid_windows])
    end_anchors = (
        valid_windows[text_starts - 1] + config.passage_words - config.anchored_words
    )
    return np.concatenate(
        [anchors[run_starts(anchors)], valid_windows[text_starts], end_anchors]
    )


def _remove_duplicate_segments(
    batch: pa.RecordBatch, config: SegmentationConfig
) -> pa.Array:
    """Remove the segments not listed in ``kept``.

    Returns each row's remaining text (null if nothing was removed) and removed spans.
    """
    segments = _find_segments(batch["text"], config)
    is_duplicate = np.ones(len(segments.row), bool)
    parent_rows = pc.list_parent_indices(batch["kept"]).to_numpy()
    is_duplicate[segments.offsets[parent_rows] + batch["kept"].flatten().to_numpy()] = (
        False
    )

    # In periodic text, a duplicate can overlap the kept occurrence, which must stay intact.
    segment_keys = segments.digest + segments.row
    _, first_indices, inverse_indices = np.unique(
        segment_keys, return_index=True, return_inverse=True
    )
    originals = first_indices[inverse_indices]
    starts = np.where(
        is_duplicate[originals],
        segments.first,
        np.maximum(segments.first, segments.last[originals]),
    )

    _, text_offsets = unpack_binary_column(batch["text"].fill_null(""), "u1")
    results = [{"text": None, "spans": []}] * len(batch)
    for row in np.unique(segments.row[is_duplicate]):
        duplicates = (
            np.flatnonzero(
                is_duplicate[segments.offsets[row] : segments.offsets[row + 1]]
            )
            + segments.offsets[row]
        )
        duplicates = duplicates[np.argsort(starts[duplicates])]
        max_ends = np.maximum.accumulate(segments.last[duplicates])
        is_span_start = np.append(True, starts[duplicates][1:] > max_ends[:-1])
        byte_starts = (
            segments.begins[starts[duplicates][is_span_start]] - text_offsets[row]
        )
        byte_ends = (
            segments.ends[max_ends[np.roll(is_span_start, -1)] - 1] - text_offsets[row]
        )
        results[row] = _remove_byte_ranges(
            batch["text"][row].as_buffer().to_pybytes(), byte_starts, byte_ends
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _remove_byte_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Remove each byte range along with the weaker of its two adjacent whitespace separators."""
    kept_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end, next_start in zip(starts, ends, [*starts[1:], len(text)]):
        before = text[byte_offset:start]
        after = text[end:next_start]
        left_sep = before[len(before.rstrip()) :]
        right_sep = after[: len(after) - len(after.lstrip())]
        if left_sep != before and (
            right_sep == after or right_sep.count(b"\n") > left_sep.count(b"\n")
        ):
            start -= len(left_sep)
        else:
            end += len(right_sep)
        kept_parts.append(text[byte_offset:start].decode())
        char_start = char_offset + len(kept_parts[-1])
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode())
        spans.append({"start": char_start, "end": char_offset})
    return {"text": "".join(kept_parts) + text[byte_offset:].decode(), "spans": spans}
