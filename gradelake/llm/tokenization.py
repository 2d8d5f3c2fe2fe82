"""Tokenization of full documents using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gradelake.llm.batches import (
    to_binary_column,
    unpack_binary_column,
    slice_batches,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_BATCH_BYTES = 4 << 20
_MAX_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 512


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast[str]
    end_id: int
    size: int

    @property
    def dtype(self) -> str:
        """The narrowest little-endian unsigned type that holds every token id."""
        return "<u2" if self.size <= 1 << 16 else "<u4"


def load_vocabulary(
    spark: SparkSession, path: str | None = None, end_id: int = 2
) -> Vocabulary:
    """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    definition = file.read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    return Vocabulary(spark.sparkContext.broadcast(definition), end_id, max_id + 1)


def encode_batches(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield slices of the batches, each with its token ids and per-row offsets.

    Each row's ``text`` is encoded, treating null as empty, and the end-of-document token is
    appended. No other special tokens are added.
    """
    encoder = None
    for batch in slice_batches(batches, _BATCH_BYTES):
        encoder = encoder or CachingEncoder(
            vocabulary.definition.value, vocabulary.dtype
        )
        ids, offsets = encoder.encode(batch["text"].fill_null(""))
        terminated_ids = np.insert(ids, offsets[1:], vocabulary.end_id)
        yield batch, terminated_ids, offsets + np.arange(len(offsets))


class CachingEncoder:
    """Tokenizer wrapper that caches byte-level BPE token ids per word, with identical output.

    These tokenizers never merge a visible character with the whitespace after it, so splitting a
    text there does not change its token ids. The pieces repeat often enough that caching them is
    several times faster than encoding whole texts. Other tokenizer types bypass the cache.
    """

    def __init__(self, definition: str, dtype: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = dtype
        self._token_bytes = _bytes_per_token(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets."""
        if self._token_bytes is None:
            return self._ask(texts.to_pylist())
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = unpack_binary_column(texts, "u1")
        split_points = _find_safe_split_points(data, text_offsets)
        words = to_binary_column(data, split_points).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        encoded = self._ids.take(cache_indices).take(words.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(split_points, text_offsets)
        ]
        return encoded.values.to_numpy(), offsets

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array(
            [], pa.large_list(pa.from_numpy_dtype(np.dtype(self._dtype)))
        )

    def _ask(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(encode([text])[0].ids, self._dtype) for text in texts]
        return np.concatenate([np.empty(0, self._dtype), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _remember(self, words: pa.Array) -> pa.Array:
        """Encode and cache any uncached ``words`` (distinct), and return every word's cache index."""
        n_cached = len(self._words)
        merged = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        self._words = merged.dictionary
        data, offsets = unpack_binary_column(self._words[n_cached:], "u1")

        # Batch words into one call only across safe split points, then use token byte lengths to
        # recover each word's ids.
        needs_split = ~np.isin(
            offsets, _find_safe_split_points(data, offsets[:0]), kind="table"
        )
        chunk_offsets = np.union1d(offsets[needs_split], offsets[::_WORDS_PER_CALL])
        ids, _ = self._ask(
            data[start:end].tobytes().decode() for start, end in pairwise(chunk_offsets)
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        self._ids = pa.concat_arrays(
            [self._ids, pa.LargeListArray.from_arrays(token_offsets, ids)]
        )
        return merged.indices[n_cached:]


def _find_safe_split_points(data: np.ndarray, forced_splits: np.ndarray) -> np.ndarray:
    """Return ``forced_splits`` and the UTF-8 offsets of spaces or line feeds after a visible character.

    Visible characters are printable ASCII and U+00C0 to U+07FF. Missing other split points affects
    only performance.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_split[forced_splits] = True
    return np.flatnonzero(is_split)


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if splitting into words is unsafe."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or model.get("type") != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(char.isspace() for token in added_tokens for char in token["content"])
    ):
        return None
    base_sizes = ((token_id, len(token)) for token, token_id in model["vocab"].items())
    sizes = dict(
        chain(
            base_sizes,
            ((token["id"], len(token["content"].encode())) for token in added_tokens),
        )
    )
    byte_lengths = np.zeros(max(sizes) + 1, np.int64)
    byte_lengths[list(sizes)] = list(sizes.values())
    return byte_lengths
