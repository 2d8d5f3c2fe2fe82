"""Test the GRU against finite differences and a reference loop, and the model on held-out text."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from gradelake.llm.gru import EOS_ID, Network
from gradelake.llm.language_model import TrainingConfig, train_language_model
from tests.builders import collect_ordered_rows, rows
from tests.llm.corpora import (
    documents,
    id_order,
    make_edge_case_rows,
    generate_words,
    words_of,
)

TINY_NETWORK = Network(hidden=3, width=3)
TRAINING = TrainingConfig(Network(16, 8), ending_groups=4, tokens_per_task=3000)


def random_parameters(rng):
    return rng.normal(
        0, 0.7, len(TINY_NETWORK.initial(np.ones(TINY_NETWORK.symbols), 0))
    )


def reference_log_probabilities(flat_params, symbols):
    """Compute log probabilities one symbol at a time, without batching or windowing."""
    weights = TINY_NETWORK.view(flat_params)
    prev_symbol = EOS_ID
    log_probs = []
    for symbol in symbols:
        if prev_symbol == EOS_ID:
            state = np.zeros(TINY_NETWORK.hidden)
        input_proj = (
            weights.embedding[prev_symbol] @ weights.from_input
            + weights.gate_bias[:, 0]
        )
        hidden_proj = state @ weights.from_state
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, TINY_NETWORK.width)
        class_exp = np.exp(weights.to_class @ state + weights.class_bias[:, 0])
        member_exp = np.exp(
            weights.to_member[class_id] @ state + weights.member_bias[class_id, :, 0]
        )
        log_probs.append(
            math.log(
                class_exp[class_id]
                / class_exp.sum()
                * member_exp[member_id]
                / member_exp.sum()
            )
        )
        prev_symbol = symbol
    return np.array(log_probs)


def test_state_is_carried_across_windows_and_reset_between_documents():
    rng = np.random.default_rng(1)
    flat_params = random_parameters(rng)
    lengths = [0, 31, 32, 33, 700, *rng.integers(9, size=400)]
    symbols = np.concatenate(
        [[*rng.integers(1, 9, size), EOS_ID] for size in lengths]
    ).astype("<u2")
    assert TINY_NETWORK.log_probabilities(flat_params, symbols) == pytest.approx(
        reference_log_probabilities(flat_params, symbols)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    flat_params = random_parameters(rng)
    targets = rng.integers(9, size=(12, 2))
    loss_weights = rng.random((12, 2))
    inputs = np.vstack([[EOS_ID, EOS_ID], targets[:-1]])

    def loss(params):
        return -sum(
            reference_log_probabilities(params, y) @ w
            for y, w in zip(targets.T, loss_weights.T)
        )

    steps = np.eye(len(flat_params)) * 1e-6
    expected = [
        (loss(flat_params + step) - loss(flat_params - step)) / 2e-6 for step in steps
    ]
    gradient, _ = TINY_NETWORK.gradient(
        flat_params, np.zeros((2, TINY_NETWORK.hidden)), inputs, targets, loss_weights
    )
    assert gradient == pytest.approx(expected, abs=1e-6)


def generate_sentences(rng, num_sentences, agree=True):
    """Generate sentences whose opening and closing numbers match if ``agree``, and differ if not."""
    words = []
    for _ in range(num_sentences):
        number = rng.randrange(4)
        words += [
            f"Open{number}",
            *generate_words(rng, 2, 6),
            f"close{(number + (not agree)) % 4}",
        ]
    return " ".join(words + generate_words(rng, 1, 300))


@pytest.fixture(scope="module")
def training_rows():
    rng = Random(1)
    return [(n, generate_sentences(rng, 12)) for n in range(600)] + make_edge_case_rows(
        100
    )


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(documents(spark, training_rows), TRAINING)


def test_model_learns_dependency_missed_by_unigram_baseline(spark, model):
    rng = Random(2)
    held_out = [(n, generate_sentences(rng, 12, agree=n < 20)) for n in range(40)]
    actual = rows(
        model.score(documents(spark, held_out)), "doc_id", "base_score", "score"
    )
    _, base_scores, scores = map(np.array, zip(*actual))
    assert (scores[:20] > 0.7 * base_scores[:20]).all()
    assert scores[:20].min() > scores[20:].max()


def test_counts_and_base_scores_match_unigram_reference(
    spark, model, training_rows, nothing_is_small
):
    def tokenize(text):
        return [*words_of(text, lower=True), None]

    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    records = [*training_rows[:50], *make_edge_case_rows(20_000)]
    expected = []
    for doc_id, text in records:
        token_freqs = np.array([counts[token] for token in tokenize(text)])
        base_score = np.log10(
            (token_freqs + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        expected.append(
            (
                doc_id,
                len(token_freqs),
                np.count_nonzero(token_freqs),
                counts.total(),
                pytest.approx(base_score),
            )
        )
    scores_df = model.score(documents(spark, records), shard_bytes=5000)
    actual = collect_ordered_rows(
        scores_df,
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )

    def sort_key(row):
        return id_order(row[0]), row[1]

    assert [row[:-1] for row in sorted(actual, key=sort_key)] == sorted(
        expected, key=sort_key
    )
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_symbol_mass_equals_sum_of_smoothed_word_counts(model):
    keys, counts = map(np.array, zip(*collect_ordered_rows(model.counts)))
    scorer = model.scorer
    expected_masses = np.bincount(scorer.alphabet.symbols_of(keys), counts + 1)
    expected_masses[1 : 1 + scorer.alphabet.groups] += 1
    assert expected_masses.tolist() == scorer.masses.tolist()


def test_training_is_independent_of_row_order(spark, model, training_rows):
    retrained = train_language_model(
        documents(spark, training_rows[::-1]).coalesce(1), TRAINING
    )
    assert np.array_equal(retrained.scorer.parameters, model.scorer.parameters)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    empty_model = train_language_model(documents(spark, []))
    assert empty_model.score(documents(spark, [])).isEmpty()
    row = empty_model.score(documents(spark, [(1, "a b")])).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(1024))
