"""Test the pipeline end to end on a corpus that exercises all five stages."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.builders import make_arrow_table, rows
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(tmp_path, records):
    table_rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in records
    ]
    pq.write_table(
        make_arrow_table(StructType.fromDDL(SCHEMA), table_rows),
        tmp_path / "documents.parquet",
    )
    return str(tmp_path)


def wrap_words(words, width):
    return "\n".join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, ids_of):
    rng, footer = Random(1), "follow us for more news"
    word_lists = [generate_words(rng, 60) for _ in range(12)]
    texts = {n: wrap_words(words, 20) for n, words in enumerate(word_lists)}
    input_texts = texts | {
        1: f"{texts[1]}\n{texts[0].splitlines()[0].upper()}",
        20: texts[2],
        21: wrap_words([*word_lists[3], "more"], 35),
        22: f"{footer} " * 9,
        23: footer,
        24: None,
    }
    records = [(n, text, ["a", "b", None][n % 3]) for n, text in input_texts.items()]
    corpus_dir = write_corpus(tmp_path, records + records[4:5])
    outputs = []

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, with_conflicting_columns(docs_df), corpus_dir).write.parquet(
            f"{corpus_dir}/{name}"
        )
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs_df.schema == StructType.fromDDL(SCHEMA)
        outputs.append(rows(docs_df, "doc_id", "text", "n_chars"))

    base_ids = sorted([*range(12), 4])
    assert [[row[0] for row in output] for output in outputs[:2]] == [
        [*base_ids, 20, 21],
        [*base_ids, 21],
    ]
    assert outputs[2] == [(n, text, len(text)) for n, text in texts.items()]
    assert Counter(doc_id % 3 for doc_id, *_ in outputs[3]) == {0: 2, 1: 4, 2: 6}
    packed = rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids")
    assert [(doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, ids in packed] == [
        (doc_id, ids_of(text)) for doc_id, text, _ in outputs[3]
    ]


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [(*row, None) for row in make_edge_case_rows()])
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filtered_dfs, packed_df = (
        stage(spark, docs_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert [len(rows(df)) for df in filtered_dfs] == [5, 14, 13, 16]
    assert packed_df.filter("piece = 0").count() == 16


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
