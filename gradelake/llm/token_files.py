"""Storage of a tokenized corpus as flat binary files that can be memory-mapped for training.

A folder holds shards in ``doc_id`` order and a Parquet table, ``manifest``, that lists them. Each
shard consists of four headerless little-endian files:

- ``<name>.tokens``: all token ids, as unsigned integers of the manifest's ``dtype``
- ``<name>.offsets``: each document's start offset, then the final end offset, unsigned 64-bit
- ``<name>.doc_ids``: the id of each document, signed 64-bit
- ``<name>.unnamed``: a null mask with one byte per document, 1 if its id is null

Offsets are relative to the shard. The manifest's ``token_base`` and ``document_base``, prefix sums
over the preceding shards, make them global, so shards can be written in parallel and in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.files import StoragePath
from gradelake.llm.batches import to_binary_column
from gradelake.llm.columns import sanitize_utf8
from gradelake.llm.tokenization import Vocabulary, encode_batches
from gradelake.llm.workspace import Workspace
from gradelake.operators.joins import get_shuffle_partitions
from gradelake.operators.running import sum_before, with_window_aggregates

_SHARDS_SCHEMA = "shard int, name string, dtype string, n_documents long, n_tokens long"
_MANIFEST_SCHEMA = f"{_SHARDS_SCHEMA}, document_base long, token_base long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_INDEX_DTYPES = {"offsets": "<u8", "doc_ids": "<i8", "unnamed": "?"}
_TOKENS_PER_READ = 1 << 21


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenize every row into ``folder``, which must have no manifest yet, and return the manifest.

    Each shard covers about ``shard_bytes`` of text. Rows are sorted by ``doc_id``, nulls last, then
    by text hash, and are not deduplicated. A null or empty text produces only the end-of-document
    token. Texts are never split across shards, other columns are ignored, and empty input produces
    an empty manifest.

    Each task attempt writes uniquely named files. The manifest is written last and lists only the
    attempts that Spark accepted, so orphaned files from a lost executor are never read.
    """
    spark = documents.sparkSession
    folder = StoragePath(spark, folder).qualified()
    if StoragePath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files.")
    df = documents.select(F.col("doc_id").cast("long"), "text")
    total_bytes = (
        df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned_df = df.repartitionByRange(
        max(1, -(-total_bytes // shard_bytes)), *sort_keys
    )
    shard_col = F.spark_partition_id().alias("shard")
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", sanitize_utf8(), shard_col
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            shard_id = first_batch["shard"][0].as_py()
            yield _write_shard(
                folder, shard_id, vocabulary, chain([first_batch], batches)
            )

    with Workspace() as workspace:
        shards_df = workspace.store(
            sorted_df.mapInArrow(write_partition, _SHARDS_SCHEMA)
        )
        base_offsets = {
            "document_base": sum_before("n_documents"),
            "token_base": sum_before("n_tokens"),
        }
        with_window_aggregates(
            shards_df, ["dtype"], ["shard"], **base_offsets
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest in ``folder``, with one row per shard."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of the stored dtype.
    """
    folder = StoragePath(spark, folder).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _iter_document_batches(
                ShardReader(folder, entry["name"], entry["dtype"]), entry["token_base"]
            )

    shards_df = read_manifest(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), "shard"
    )
    return shards_df.mapInArrow(read_partition, _DOCUMENTS_SCHEMA)


class ShardReader:
    """Random access to one shard: ``shard[n]`` is a view of the token ids of its n-th document.

    Files on a mounted file system are memory-mapped. Files in an object store or HDFS cannot be
    mapped and are read fully into memory.
    """

    def __init__(self, folder: str, name: str, dtype: str) -> None:
        filesystem, path = _resolve_filesystem(folder)

        def load_array(suffix: str, dtype: str) -> np.ndarray:
            if filesystem.type_name == "local":
                return np.memmap(f"{path}/{name}.{suffix}", dtype, "r")
            with filesystem.open_input_file(f"{path}/{name}.{suffix}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        self.tokens = load_array("tokens", dtype)
        self.offsets, self.doc_ids, self.unnamed = (
            load_array(*spec) for spec in _INDEX_DTYPES.items()
        )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self.tokens[self.offsets[index] : self.offsets[index + 1]]


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop-style path to an Arrow file system and path."""
    if folder.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _write_shard(
    folder: str,
    shard_id: int,
    vocabulary: Vocabulary,
    batches: Iterator[pa.RecordBatch],
) -> pa.RecordBatch:
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = f"shard-{shard_id:06d}-{uuid4().hex}"
    n_documents = 0
    n_tokens = 0
    with ExitStack() as stack:
        files = {
            suffix: stack.enter_context(
                filesystem.open_output_stream(f"{path}/{name}.{suffix}")
            )
            for suffix in ("tokens", *_INDEX_DTYPES)
        }

        def append(suffix: str, values: np.ndarray | pa.Array) -> None:
            files[suffix].write(
                np.array(values, _INDEX_DTYPES.get(suffix, vocabulary.dtype)).data
            )

        append("offsets", np.zeros(1))
        for batch, ids, offsets in encode_batches(vocabulary, batches):
            append("tokens", ids)
            append("offsets", n_tokens + offsets[1:])
            append("doc_ids", batch["doc_id"].fill_null(0))
            append("unnamed", batch["doc_id"].is_null())
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(ids)
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "name": [name],
            "dtype": [vocabulary.dtype],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _iter_document_batches(
    shard: ShardReader, token_base: int
) -> Iterator[pa.RecordBatch]:
    start = 0
    while start < len(shard):
        limit = shard.offsets[start] + _TOKENS_PER_READ
        end = min(len(shard), int(np.searchsorted(shard.offsets, limit)))
        offsets = np.array(shard.offsets[start : end + 1], np.int64)
        ids = np.array(shard.tokens[offsets[0] : offsets[-1]], "<u4")
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    shard.doc_ids[start:end], mask=shard.unnamed[start:end]
                ),
                "start": token_base + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_column(ids, offsets - offsets[0]),
            }
        )
        start = end
