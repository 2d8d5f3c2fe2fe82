"""A word-level recurrent language model, trained on a corpus and used to score whole documents.

Documents are tokenized into words, with ASCII letters lowercased, followed by an EOS token. The
network has a fixed vocabulary of symbols: EOS, the most frequent words, and suffix buckets for all
other words. Within a bucket, a word's probability comes from its exact training count with add-one
smoothing. The counts stay in a distributed table, so the model sent to tasks does not grow with the
corpus.

Training uses local SGD (Stich, 2019). In each of a few phases, every task trains the network on its
own documents and the resulting parameters are averaged. Each document is trained on exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.llm.batches import (
    to_binary_column,
    unpack_binary_column,
    slice_batches,
    hash_words,
    splitmix64_finalize,
    segment_sums,
    split_words,
)
from gradelake.llm.gru import EOS_ID, Network
from gradelake.llm.shards import SHARD_BYTES, with_shards
from gradelake.llm.workspace import Workspace, materialize_for_application

_EOS_KEY = 0
_SUFFIX_BYTES = 3
_SYMBOL_DTYPE = "<u2"
# Average parameters as fixed-point integers so that the sum does not depend on task order.
_FIXED_POINT_SCALE = 2.0**48
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """``window`` is the truncated backpropagation length; ``tokens_per_task`` sets task size."""

    network: Network = Network()
    ending_groups: int = 256
    phases: int = 4
    window: int = 16
    learning_rate: float = 0.02
    tokens_per_task: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.ending_groups < self.network.symbols <= 1 << 16:
            raise ValueError(
                "A network has more symbols than ending groups, and at most 65,536."
            )


@dataclass(frozen=True)
class SymbolTable:
    """Maps word keys to symbol ids: EOS, ``groups`` suffix buckets, then sorted ``common`` words."""

    groups: int
    common: np.ndarray

    def symbols_of(self, keys: np.ndarray) -> np.ndarray:
        common_symbols = 1 + self.groups + np.searchsorted(self.common, keys)
        symbols = np.where(
            np.isin(keys, self.common), common_symbols, 1 + keys % self.groups
        )
        return np.where(keys == _EOS_KEY, EOS_ID, symbols).astype(_SYMBOL_DTYPE)


@dataclass(frozen=True)
class Scorer:
    """The model state sent to tasks. ``masses`` holds each symbol's add-one smoothed count."""

    network: Network
    parameters: np.ndarray
    alphabet: SymbolTable
    masses: np.ndarray
    train_tokens: int
    distinct_tokens: int

    def score(self, shard: pa.Table, shard_counts: pa.Table) -> pa.Table:
        keys, token_indices, offsets = tokenize(shard["text"], self.alphabet.groups)
        order = np.argsort(keys)
        counts = np.zeros(len(keys), np.int64)
        shard_counts = shard_counts.sort_by("key")
        counts[order[np.searchsorted(keys[order], shard_counts["key"])]] = shard_counts[
            "count"
        ]

        symbols = self.alphabet.symbols_of(keys)
        unigram_scores = np.log10(
            (counts + 1) / (self.train_tokens + self.distinct_tokens + 1)
        )
        within_symbol_scores = np.log10((counts + 1) / self.masses[symbols])
        log_probs = self.network.log_probabilities(
            self.parameters, symbols[token_indices]
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": segment_sums((counts > 0)[token_indices], offsets),
                "base_score": segment_sums(unigram_scores[token_indices], offsets),
                "score": segment_sums(
                    within_symbol_scores[token_indices] + log_probs / math.log(10),
                    offsets,
                ),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its table of training ``counts`` by word ``key``."""

    counts: DataFrame
    scorer: Scorer

    def score(self, documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
        """Return one row per input row with ``score``, the log10 probability of its full text.

        The output also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens`` and ``base_score`` (the log10 probability under an add-one smoothed unigram
        model). Null or empty text is scored as a single EOS token. The hidden state is never reset
        within a document, however long. Ids may be null or duplicated; other columns are ignored.

        Training counts are looked up once per distinct word in each shard.
        """
        scorer = self.scorer
        texts = documents.select(F.col("doc_id").cast("long"), "text")
        doc_hash = F.xxhash64("doc_id", "text")
        shards = with_shards(texts, F.octet_length("text"), doc_hash, shard_bytes)[
            0
        ].groupBy("shard")

        def extract_keys(shard: pa.Table) -> pa.Table:
            keys = tokenize(shard["text"], scorer.alphabet.groups)[0]
            return pa.table(
                {"shard": pa.repeat(shard["shard"][0], len(keys)), "key": keys}
            )

        counts_by_shard = shards.applyInArrow(
            extract_keys, "shard long, key long"
        ).join(self.counts, "key")
        scores = shards.cogroup(counts_by_shard.groupBy("shard")).applyInArrow(
            lambda shard, shard_counts: scorer.score(shard, shard_counts),
            _SCORES_SCHEMA,
        )
        return scores.withColumn(
            "train_tokens", F.lit(scorer.train_tokens).cast("long")
        )


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count tokens and train the network on all ``documents``.

    Null text is treated as empty, and every duplicate row is counted. Empty input produces a model
    with no known tokens. The result does not depend on input partitioning.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("lot"), "text")
    counts = materialize_for_application(_count_tokens(texts, config.ending_groups))
    symbol_table, symbol_counts, n_tokens, n_distinct = _build_symbol_table(
        counts, config
    )
    params = config.network.initial(symbol_counts, config.seed)
    with Workspace() as workspace:
        encoded = workspace.store(_encode(texts, symbol_table, config.phases))
        for phase, n_phase_tokens in sorted(
            encoded.groupBy("phase").sum("n_tokens").collect()
        ):
            phase_docs = encoded.filter(F.col("phase") == phase)
            learning_rate = config.learning_rate * (1 - phase / config.phases)
            params = _train_phase(
                phase_docs, n_phase_tokens, params, learning_rate, config
            )
    scorer = Scorer(
        config.network, params, symbol_table, symbol_counts, n_tokens, n_distinct
    )
    return LanguageModel(counts, scorer)


def tokenize(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token keys, each token's index into them, and per-text token offsets.

    A word's key is a 64-bit hash, adjusted so that ``key % n_buckets`` depends only on its suffix.
    """
    unique_words, word_indices, offsets = split_words(texts, lower=True)
    word_bytes, byte_offsets = unpack_binary_column(unique_words, "u1")
    suffixes = np.zeros(len(unique_words), np.uint64)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8
            | word_bytes[np.maximum(byte_offsets[1:] - i, byte_offsets[:-1])]
        )
    hashes = hash_words(unique_words).view(np.int64)
    keys = (
        hashes
        - hashes % n_buckets
        + (splitmix64_finalize(suffixes) % n_buckets).view(np.int64)
    )
    token_indices = np.insert(word_indices, offsets[1:], len(keys))
    return np.append(keys, _EOS_KEY), token_indices, offsets + np.arange(len(offsets))


def _count_tokens(texts: DataFrame, n_buckets: int) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SHARD_BYTES):
            keys, token_indices, _ = tokenize(batch["text"], n_buckets)
            yield pa.record_batch({"key": keys, "count": np.bincount(token_indices)})

    partial_counts = texts.select("text").mapInArrow(
        count_batch_tokens, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _build_symbol_table(
    counts: DataFrame, config: TrainingConfig
) -> tuple[SymbolTable, np.ndarray, int, int]:
    """Return the symbol table, smoothed symbol counts, and the total and distinct token counts.

    Each suffix bucket reserves one extra count for words not seen in training.
    """
    n_buckets = config.ending_groups
    n_symbols = config.network.symbols
    word_counts = counts.filter(F.col("key") != _EOS_KEY)
    common_words = sorted(
        word_counts.orderBy(F.desc("count"), "key")
        .limit(n_symbols - n_buckets - 1)
        .collect()
    )
    symbol_table = SymbolTable(
        n_buckets, np.array([key for key, _ in common_words], np.int64)
    )

    bucket = F.when(F.col("key") == _EOS_KEY, EOS_ID).otherwise(
        1 + F.pmod("key", F.lit(n_buckets))
    )
    totals = counts.groupBy(bucket).agg(F.sum("count"), F.count("*")).collect()
    symbol_counts = np.ones(n_symbols)
    for symbol, n_tokens, n_distinct in totals:
        symbol_counts[symbol] += n_tokens + (0 if symbol == EOS_ID else n_distinct)
    for symbol, (key, count) in enumerate(common_words, 1 + n_buckets):
        symbol_counts[symbol] = count + 1
        symbol_counts[1 + key % n_buckets] -= count + 1
    return (
        symbol_table,
        symbol_counts,
        sum(row[1] for row in totals),
        sum(row[2] for row in totals),
    )


def _encode(texts: DataFrame, symbol_table: SymbolTable, n_phases: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            keys, token_indices, offsets = tokenize(batch["text"], symbol_table.groups)
            symbols = to_binary_column(
                symbol_table.symbols_of(keys)[token_indices], offsets
            )
            yield pa.record_batch(
                {"lot": batch["lot"], "n_tokens": np.diff(offsets), "symbols": symbols}
            )

    encoded = texts.mapInArrow(
        encode_batches, "lot long, n_tokens long, symbols binary"
    )
    return encoded.withColumn("phase", F.pmod(F.xxhash64("lot"), F.lit(n_phases)))


def _train_phase(
    encoded: DataFrame,
    n_tokens: int,
    params: np.ndarray,
    learning_rate: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Train one model replica per task and average the parameters, weighted by token count."""

    def train_replica(task_docs: pa.Table) -> pa.Table:
        stream, _ = unpack_binary_column(
            task_docs.sort_by("lot")["symbols"], _SYMBOL_DTYPE
        )
        local_params = config.network.train(
            params, stream, config.window, learning_rate
        )
        weighted_params = local_params.astype(np.float64) * (
            len(stream) / n_tokens * _FIXED_POINT_SCALE
        )
        return pa.table(
            {
                "place": np.arange(len(local_params)),
                "part": weighted_params.astype(np.int64),
            }
        )

    task_id = F.pmod("lot", F.lit(-(-n_tokens // config.tokens_per_task))).alias("task")
    docs_by_task = encoded.select(task_id, "lot", "symbols").groupBy("task")
    sums = (
        docs_by_task.applyInArrow(train_replica, "place long, part long")
        .groupBy("place")
        .sum("part")
    )
    return (sums.toArrow().sort_by("place")[1].to_numpy() / _FIXED_POINT_SCALE).astype(
        np.float32
    )
