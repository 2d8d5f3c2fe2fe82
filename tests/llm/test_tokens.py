"""Test encoding, binary token files and packing against the reference tokenizer on full texts."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gradelake.llm import tokenization
from gradelake.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from gradelake.llm.token_files import ShardReader, read_token_files, write_token_files
from gradelake.llm.tokenization import (
    DEFAULT_TOKENIZER_FILE,
    CachingEncoder,
    load_vocabulary,
)
from tests.builders import make_df, rows
from tests.llm.corpora import (
    documents,
    id_order,
    sorted_reprs,
    make_edge_case_rows,
    generate_words,
)

TEXT_FRAGMENTS = [
    *" " * 6,
    *"\n\n\t\r\v\x85\xa0 　\x1c\x00'.1éßж中😀́",
    *("a", "the", "'s", "'ll", "12", "<|endoftext|>", "<|"),
]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("file", [DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(tokenizer_dir, monkeypatch, file):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_BYTES", 100_000)
    tokenizer_json = (tokenizer_dir / file).read_text()
    rng = Random(1)
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json, "<u2")
    batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(300)]
        for _ in range(8)
    ]
    for texts in [[""], *batches, batches[-1], ["", ""]]:
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["16 bits", "32 bits"])
def test_token_files_round_trip_all_rows_in_order(spark, tmp_path, ids_of, end_id):
    rng = Random(1)
    output_dir = f"{tmp_path}/a 100% new folder"
    records = make_edge_case_rows() + [
        (n, " ".join(generate_words(rng, n))) for n in rng.sample(range(200), 200)
    ]
    vocabulary = load_vocabulary(spark, end_id=end_id)
    manifest_df = write_token_files(
        documents(spark, records), output_dir, vocabulary, shard_bytes=100_000
    )

    actual = rows(
        read_token_files(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, ids = map(list, zip(*actual))
    assert starts == [0, *accumulate(lengths[:-1])]
    assert doc_ids == sorted(doc_ids, key=id_order)
    assert sorted_reprs(zip(doc_ids, map(unpacked, ids))) == sorted_reprs(
        (doc_id, [*ids_of(text)[:-1], end_id]) for doc_id, text in records
    )

    entries = rows(manifest_df, "document_base", "token_base", "name", "dtype")
    assert len(entries) > 3
    for document_base, token_base, name, dtype in entries:
        shard = ShardReader(output_dir, name, dtype)
        assert (
            isinstance(shard.tokens, np.memmap) and token_base == starts[document_base]
        )
        assert (
            shard.tokens.itemsize == (2 if end_id == 2 else 4)
            and shard.offsets.itemsize == 8
        )
        assert shard[-1].tolist() == unpacked(ids[document_base + len(shard) - 1])


def test_ignores_files_not_in_manifest(spark, tmp_path, vocabulary):
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"left by a failed attempt")
    assert write_token_files(documents(spark, []), str(tmp_path), vocabulary).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), vocabulary)


def pack_into_bins(lengths, capacity):
    bins = defaultdict(list)
    for bin_id, _, length in sorted(zip(*best_two_fit(lengths, capacity), lengths)):
        bins[bin_id].append(length)
    return list(bins.values())


def reference_best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        items = []
        for length in list(remaining):
            if sum(items) + length <= capacity:
                items.append(length)
                remaining.remove(length)
        available = capacity - sum(items[:-1])
        candidates = [length for length in remaining if length >= capacity / 6]
        pairs = [
            pair
            for pair in combinations(candidates, 2)
            if items[-1] < sum(pair) <= available
        ]
        if pairs and len(items) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            for length in best_pair:
                remaining.remove(length)
            remaining = sorted([*remaining, items.pop()], reverse=True)
            items += best_pair
        bins.append(items)
    return bins


def test_swapping_shortest_item_for_a_pair_saves_a_bin():
    assert pack_into_bins([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


@given(st.lists(st.integers(1, 24), max_size=40))
def test_best_two_fit_matches_brute_force(lengths):
    assert pack_into_bins(lengths, 24) == reference_best_two_fit(lengths, 24)


def test_packed_sequences_contain_each_token_exactly_once(spark, vocabulary, ids_of):
    rng, capacity = Random(1), 64
    records = make_edge_case_rows(5000) + [
        (n, " ".join(generate_words(rng, n % 45))) for n in range(900)
    ]
    records += [(1000 + size, " a" * (size - 1)) for size in (63, 64, 65, 128, 129)]
    pieces_df = split_into_pieces(documents(spark, records), vocabulary, capacity)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "0 AS lot", "0 AS offset"), capacity, pool_size=700
    )

    expected = []
    for doc_id, text in records:
        ids = ids_of(text)
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        starts = [0, *ends]
        expected += [
            (doc_id, n, starts[n], ids[starts[n] : end]) for n, end in enumerate(ends)
        ]
    actual = rows(
        packed_df, "sequence_id", "offset", "length", "doc_id", "piece", "start", "ids"
    )
    assert sorted_reprs(
        (*row[3:6], unpacked(row[6])) for row in actual
    ) == sorted_reprs(expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, length, *_, ids in actual:
        assert (offset, length) == (len(sequences[sequence_id]) // 4, len(ids) // 4)
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= 1.03 * sum(row[2] for row in actual) / capacity
    assert dict(rows(assemble_sequences(packed_df), "sequence_id", "ids")) == sequences


def test_invalid_utf8_is_encoded_as_replacement_character(
    spark, tmp_path, vocabulary, ids_of
):
    # The text intentionally contains an invalid UTF-8 byte.
    corrupt_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61ff2062') AS text"
    )
    write_token_files(corrupt_df, str(tmp_path), vocabulary)
    for result_df in (
        split_into_pieces(corrupt_df, vocabulary),
        read_token_files(spark, str(tmp_path)),
    ):
        assert unpacked(result_df.first().ids) == ids_of("a\ufffd b")


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_pieces(split_into_pieces(documents(spark, []), vocabulary)).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="from 1 to 8"):
        pack_pieces(make_df(spark, "length long", [(length,)]), capacity=8)
