"""Test suffix-array repetition metrics against brute-force n-gram counts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gradelake.llm.batches import lengths_to_offsets
from gradelake.llm.repetition import evaluate_repetition, longest_repeat_lengths
from tests.builders import collect_ordered_rows, rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    words_of,
)

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_spans",
)


@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4))
def test_longest_repeat_lengths_match_brute_force(texts):
    expected = [
        max(
            len(commonprefix([text[i:], text[j:]])) * (j != i) for j in range(len(text))
        )
        for text in texts
        for i in range(len(text))
    ]
    word_ids = np.array(sum(texts, []), np.int32)
    assert (
        longest_repeat_lengths(
            word_ids, lengths_to_offsets(list(map(len, texts)))
        ).tolist()
        == expected
    )


def brute_force(text):
    words = words_of(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    runs = (
        list(run)
        for is_covered, run in groupby(range(len(words)), covered.__contains__)
        if is_covered
    )
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
        [{"start": run[0], "end": run[-1] + 1} for run in runs],
    )


def test_repetition_metrics_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "A ", "é#\n", "é#\n", "<|>\r\n", "\n \n"]
    records = [(n, "".join(rng.choices(fragments, k=n * 3))) for n in range(120)]
    records += [
        *make_edge_case_rows(),
        (500, "la " * 100_000),
        (501, "la " * 9),
        (502, "la " * 8),
    ]
    result_df = evaluate_repetition(documents(spark, records))
    actual = collect_ordered_rows(result_df, "text", *MEASURES)
    assert len(actual) == len(records)
    for text, *metrics in actual:
        assert tuple(metrics) == brute_force(text)
    assert_extra_columns_preserved(result_df, "kept")


def test_each_rule_rejects_documents_just_past_its_threshold(spark):
    def make_text(repeat_length, total_words):
        words = [f"w{n:04d}" for n in range(total_words - repeat_length)]
        return " ".join(words + words[:repeat_length])

    cases = [
        (0, 19),
        (0, 20),
        (10, 80),
        (10, 79),
        (15, 100),
        (15, 99),
        (200, 2000),
        (201, 2000),
    ]
    result_df = evaluate_repetition(
        documents(spark, [(n, make_text(*case)) for n, case in enumerate(cases)])
    )
    assert [
        row[1:]
        for row in rows(result_df, "doc_id", "longest_repeat", "base_failed", "kept")
    ] == [
        (0, True, False),
        (0, False, True),
        (10, False, True),
        (10, False, False),
        (15, False, False),
        (15, True, False),
        (200, False, True),
        (201, False, False),
    ]
    plan = result_df.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EvalPython") == 1


def test_handles_empty_input_and_null_text(spark):
    assert evaluate_repetition(documents(spark, [])).isEmpty()
    assert rows(
        evaluate_repetition(documents(spark, [(1, None)])), "n_words", "kept"
    ) == [(0, False)]
