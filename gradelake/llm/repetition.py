"""Text repetition quality filters based on suffix arrays.

Sorting the suffixes of a text puts all occurrences of a repeated phrase next to each other, as an
interval of the longest-common-prefix (LCP) array. The deepest interval around a suffix gives the
longest repeat that starts there, and the union of those spans is the union of all maximal repeats.
Documents are independent, so the operator runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.batches import (
    unpack_binary_column,
    slice_batches,
    to_list_column,
    run_starts,
    segment_maxima,
    segment_sums,
    split_words,
)
from gradelake.llm.columns import nest_row, unnest_row

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter.

    A *repeat* is a phrase of at least ``min_repeat_words`` words that occurs more than once in a
    text. The base rules reject a text that is too short or has over ``max_repeat_percent`` of its
    words in repeats. ``max_covered_fraction`` limits the fraction of word characters covered by
    repeats, and ``max_longest_repeat`` limits the word count of the longest repeat.
    """

    min_repeat_words: int = 8
    min_words: int = 20
    max_repeat_percent: int = 30
    max_covered_fraction: float = 0.25
    max_longest_repeat: int = 200

    def __post_init__(self) -> None:
        if self.min_repeat_words < 1:
            raise ValueError("A repeat has at least one word.")

    def base_failed(self, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )

    def within_limits(self, metrics: Column) -> Column:
        coverage_ok = (
            metrics["repeat_chars"] <= self.max_covered_fraction * metrics["word_chars"]
        )
        return coverage_ok & (metrics["longest_repeat"] <= self.max_longest_repeat)


def evaluate_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add document-level repetition metrics and the ``base_failed`` and ``kept`` flags to each row.

    - ``n_words``, ``word_chars``: number of words, and of code points in those words.
    - ``n_symbols``: number of characters that belong to ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``repeat_spans``: the union of all repeats, as half-open ranges of word indices. Matching is
      case-sensitive and includes first and overlapping occurrences.
    - ``n_repeat_words``, ``repeat_chars``: number of words in those spans, and of their code points.
    - ``longest_repeat``: word count of the longest repeated phrase, with no minimum length.

    A null or empty text has no words and fails. Each row is evaluated on its text alone, so null
    ids, duplicate ids and duplicate rows have no effect. A text of n words uses O(n log n) memory.
    """
    metrics_udf = F.arrow_udf(_METRICS_SCHEMA)(_make_metrics_fn(rules.min_repeat_words))
    # Mark the UDF nondeterministic so a downstream filter on the flags does not evaluate it again.
    nested_df = nest_row(documents, measures=metrics_udf.asNondeterministic()("text"))
    metrics = F.col("measures")
    failed = rules.base_failed(metrics)
    return unnest_row(
        nested_df,
        **{name: metrics[name] for name in nested_df.schema["measures"].dataType.names},
        base_failed=failed,
        kept=~failed & rules.within_limits(metrics),
    )


def _make_metrics_fn(min_repeat_words: int):
    def compute_batch_metrics(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            slices = slice_batches([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                list(map(partial(_compute_metrics, min_repeat_words), slices))
            )

    return compute_batch_metrics


def _compute_metrics(min_repeat_words: int, batch: pa.RecordBatch) -> pa.StructArray:
    texts = batch["text"].fill_null("")
    unique_words, word_ids, offsets = split_words(texts, lower=False)
    char_counts = pc.utf8_length(unique_words).to_numpy()[word_ids]
    word_bytes, byte_offsets = unpack_binary_column(unique_words, "u1")
    symbol_counts = segment_sums(np.isin(word_bytes, list(SYMBOLS)), byte_offsets)[
        word_ids
    ]

    repeat_lengths = longest_repeat_lengths(word_ids, offsets)
    positions = np.arange(len(word_ids))
    max_ends = np.maximum.accumulate(
        np.where(repeat_lengths >= min_repeat_words, positions + repeat_lengths, 0)
    )
    is_covered = max_ends > positions
    dup_line_counts = map(
        _count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()
    )
    metrics = {
        "n_words": np.diff(offsets),
        "word_chars": segment_sums(char_counts, offsets),
        "n_symbols": segment_sums(symbol_counts, offsets),
        "n_dup_lines": np.fromiter(dup_line_counts, np.int64),
        "n_repeat_words": segment_sums(is_covered, offsets),
        "repeat_chars": segment_sums(char_counts * is_covered, offsets),
        "longest_repeat": segment_maxima(repeat_lengths, offsets),
        "repeat_spans": _covered_spans(is_covered, offsets),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _covered_spans(is_covered: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the contiguous spans of covered words in each text."""
    is_boundary = np.zeros(len(is_covered) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[run_starts(is_covered)] = True
    boundaries = np.flatnonzero(is_boundary)
    is_span = is_covered[boundaries[:-1]]
    starts = boundaries[:-1][is_span]
    ends = boundaries[1:][is_span]
    text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_list_column(spans, np.searchsorted(starts, offsets))


def longest_repeat_lengths(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest phrase starting at each position that repeats in its text.

    All texts share one suffix array. Each gets a disjoint alphabet and its own end sentinel, so
    common prefixes never cross text boundaries.
    """
    text_ids = np.arange(len(offsets) - 1)
    alphabet_size = int(word_ids.max(initial=0)) + 2
    word_text_ids = np.repeat(text_ids, np.diff(offsets))
    symbols = np.repeat(text_ids * alphabet_size, np.diff(offsets) + 1)
    word_positions = np.arange(len(word_ids)) + word_text_ids
    symbols[word_positions] += word_ids + 1

    suffixes, ranks = _build_suffix_array(symbols)
    lcp = _build_lcp_array(suffixes, ranks)
    max_lcp = np.empty(len(symbols), np.int64)
    max_lcp[suffixes] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    return max_lcp[word_positions]


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes in each round.

    Also returns the suffix ranks by the first 1, 2, 4, ... symbols. The last symbol must be unique.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    rank = np.zeros(size, np.int32)
    ranks = []
    tied, keys = np.arange(size), symbols
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied][order]
        starts = run_starts(keys[order])
        lengths = np.diff(starts, append=len(tied))
        rank[suffixes[tied]] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        keys = (
            rank[suffixes[tied]] * np.int64(size)
            + rank[suffixes[tied] + (1 << len(ranks))]
        )
        ranks.append(rank.copy())
    return suffixes, ranks


def _build_lcp_array(suffixes: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Compute the common prefix length of each pair of adjacent suffixes by binary lifting."""
    lcp = np.zeros(len(suffixes) - 1, np.int64)
    match_indices = np.flatnonzero(np.diff(ranks[0][suffixes]) == 0)
    left = suffixes[match_indices]
    right = suffixes[match_indices + 1]
    for level in reversed(range(len(ranks) - 1)):
        step = (ranks[level][left] == ranks[level][right]) * (1 << level)
        left += step
        right += step
    lcp[match_indices] = left - suffixes[match_indices]
    return lcp
