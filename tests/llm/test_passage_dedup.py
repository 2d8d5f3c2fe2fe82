"""Test line, paragraph and passage deduplication."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from gradelake.llm.passage_dedup import SegmentationConfig, remove_repeated_passages
from tests.builders import collect_ordered_rows, rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_words,
    words_of,
)

LINE_UNITS = SegmentationConfig(min_words=1, passage_words=None)


def cleaned_texts(spark, texts, *args):
    cleaned_df = remove_repeated_passages(documents(spark, enumerate(texts)), *args)
    return [text for _, text in rows(cleaned_df, "doc_id", "text")]


def test_matches_normalized_lines_and_reports_original_offsets(spark):
    texts = ["The ﬁrst line.\nÉté", "😀 new\n  the FIRST,\tline\nlast\nété!"]
    cleaned_df = remove_repeated_passages(
        documents(spark, enumerate(texts)), LINE_UNITS
    )
    assert rows(cleaned_df, "doc_id", "text", "removed_spans") == [
        (0, texts[0], []),
        (1, "😀 new\n  last", [{"start": 8, "end": 24}, {"start": 28, "end": 33}]),
    ]
    assert_extra_columns_preserved(cleaned_df)


def test_keeps_first_occurrence_of_each_line(spark):
    rng, seen, expected = Random(1), set(), []
    corpus = [
        [" ".join(generate_words(rng, rng.randint(1, 3), 7)) for _ in range(8)]
        for _ in range(80)
    ]
    for lines in corpus:
        expected.append(
            "\n".join(line for line in dict.fromkeys(lines) if line not in seen)
        )
        seen.update(lines)
    assert cleaned_texts(spark, map("\n".join, corpus), LINE_UNITS) == expected


def test_removes_whole_paragraphs_using_custom_rank(spark):
    texts = ["a b\nc\n\nd e f\n\nshort", "a\nb c\n \nshort\n\nd e f\ng"]
    config = SegmentationConfig("paragraph", min_words=2, passage_words=None)
    assert cleaned_texts(spark, texts, config, -F.col("doc_id")) == [
        "d e f\n\nshort",
        texts[1],
    ]


def test_removes_passages_within_lines_and_ignores_short_overlaps(spark):
    rng = Random(1)
    passages = [
        generate_words(rng, size) for size in [50] * 30 + [51, 80, 400] + [35] * 10
    ]
    corpus = [
        [
            *generate_words(rng, rng.randint(1, 60)),
            *passage,
            *generate_words(rng, rng.randint(1, 60)),
        ]
        for passage in passages * 3
    ]
    cleaned = list(map(words_of, cleaned_texts(spark, map(" ".join, corpus))))
    for doc_id, (before, after, passage) in enumerate(
        zip(corpus, cleaned, passages * 3)
    ):
        removed = Counter(before) - Counter(after)
        if doc_id < len(passages) or len(passage) < 36:
            assert after == before
        else:
            assert removed <= Counter(passage) and removed.total() >= max(
                36, len(passage) - 28
            )


def test_periodic_text_keeps_only_first_segment(spark):
    assert cleaned_texts(spark, ["la " * 500, "la " * 70]) == ["la " * 36, ""]


def test_removes_only_reported_spans_from_edge_case_rows(spark, nothing_is_small):
    records = make_edge_case_rows()
    input_df = documents(spark, records).withColumn("original", F.col("text"))
    actual = collect_ordered_rows(
        remove_repeated_passages(input_df),
        "doc_id",
        "original",
        "text",
        "removed_spans",
    )
    assert len(actual) == len(records)
    changed = [row for row in actual if row[1] != row[2] or row[3]]
    duplicate_text = dict(records)[2**63 - 1]
    assert changed == [
        (None, duplicate_text, "", [{"start": 0, "end": len(duplicate_text)}])
    ]


def test_empty_input_and_blank_text_are_unchanged(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    assert cleaned_texts(spark, [None, "", " "]) == [None, "", " "]
