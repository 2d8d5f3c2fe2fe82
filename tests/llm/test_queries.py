"""Test the corpus queries on the provided tables, comparing with reference SQL where possible."""

from __future__ import annotations

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from gradelake.llm import queries
from gradelake.llm.__main__ import main
from gradelake.llm.token_files import read_token_files
from tests.builders import rows
from tests.comparison import assert_same_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def encoded(folder, ids_of):
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4") for row in table.to_pylist()
    }


@pytest.mark.parametrize(
    "name",
    [
        "trigram_groups",
        "embedding_groups",
        "repetition_verdicts.partial",
        "source_mix.partial",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.get_duckdb_sql(name)).to_arrow_table()
    result_df = getattr(queries, name.removesuffix(".partial"))(spark, folder)
    assert_same_table(result_df.toArrow().select(range(expected.num_columns)), expected)


def test_token_file_index_matches_reference_tokenizer(spark, folder, encoded):
    starts = accumulate(map(len, encoded.values()), initial=0)
    assert rows(queries.token_file_index(spark, folder)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]


def test_packing_overhead_is_within_one_percent(spark, folder, encoded):
    columns = ("sequence_id", "doc_id", "start", "length", "ids_crc32")
    pieces = rows(queries.packed_pieces(spark, folder), *columns)
    total_tokens = 0
    for _, doc_id, start, length, checksum in pieces:
        assert checksum == zlib.crc32(encoded[doc_id][start : start + length])
        total_tokens += length
    assert total_tokens == sum(map(len, encoded.values()))
    assert len({piece[0] for piece in pieces}) <= 1.01 * total_tokens / 1024


def test_model_beats_unigram_baseline_on_held_out_documents(spark, folder):
    scores = queries.language_model_scores(spark, folder).toPandas()
    expected = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores.doc_id]
    assert scores.held_out.tolist() == expected
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    held_out = scores[scores.held_out]
    assert held_out.score.sum() > 0.95 * held_out.base_score.sum()


def test_cli_writes_query_results_and_token_files(spark, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.001")
    main(["license_notices", input_dir, f"{tmp_path}/notices"])
    main(["tokens", input_dir, f"{tmp_path}/tokens", "--end-id", "7"])
    docs_df = queries.read_documents(spark, input_dir)
    notices_df = spark.read.parquet(f"{tmp_path}/notices").where(
        "array_contains(licenses, 'MIT')"
    )
    assert rows(notices_df, "doc_id") == rows(
        docs_df.where("text LIKE '%MIT License%'"), "doc_id"
    )
    tokens_df = read_token_files(spark, f"{tmp_path}/tokens").where(
        "endswith(ids, X'07000000')"
    )
    assert tokens_df.count() == docs_df.count()
