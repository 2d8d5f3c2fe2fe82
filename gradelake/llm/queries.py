"""Queries that run each operator with its production settings on a full table in a data folder."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm.columns import word_count
from gradelake.llm.embedding_dedup import link_embeddings
from gradelake.llm.language_model import train_language_model
from gradelake.llm.licenses import scan_licenses
from gradelake.llm.line_dedup import remove_similar_lines
from gradelake.llm.mixing import plan_mix
from gradelake.llm.ngram_join import group_similar_documents
from gradelake.llm.packing import split_into_pieces, pack_pieces
from gradelake.llm.passage_dedup import remove_repeated_passages
from gradelake.llm.repetition import evaluate_repetition
from gradelake.llm.token_files import read_token_files, write_token_files
from gradelake.llm.tokenization import load_vocabulary
from gradelake.scratch import create_scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = split_into_pieces(_read_texts(spark, folder), load_vocabulary(spark))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def similar_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least 0.8."""
    deduplicated = remove_similar_lines(_read_texts(spark, folder))
    return deduplicated.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as binary token files and return each document's location and checksum."""
    output_folder = create_scratch_folder(spark, "tokens")
    write_token_files(_read_texts(spark, folder), output_folder, load_vocabulary(spark))
    return (
        read_token_files(spark, output_folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for source weights 1, 2, 3, 1, ..., up to 3 epochs."""
    documents = read_documents(spark, folder)
    sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_mix(sizes, SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics = evaluate_repetition(_read_texts(spark, folder))
    return metrics.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings that share a label and are linked by a cosine similarity of 0.93 or more."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    groups = link_embeddings(
        embeddings.select("vec_id", "embedding", "label"), threshold=0.93
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines and passages, returning the remaining text and the removed spans."""
    deduplicated = remove_repeated_passages(_read_texts(spark, folder))
    removed_chars_sql = (
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.withColumn("n_removed_chars", F.expr(removed_chars_sql))


def trigram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of 0.9 or more on three-word shingles."""
    groups = group_similar_documents(
        _read_texts(spark, folder), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses each document mentions, their locations and whether any restricts use."""
    scanned = scan_licenses(_read_texts(spark, folder))
    is_restricted = F.array_contains("notices.terms", "restricted").alias("restricted")
    return scanned.select("doc_id", "licenses", is_restricted, "notices")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a recurrent model on 6/7 of the corpus and return each document's log10 probability."""
    texts = _read_texts(spark, folder)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = train_language_model(texts.filter(~is_held_out)).score(texts)
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *count_columns, "base_score", "score"
    )


QUERIES = (
    repetition_verdicts,
    license_notices,
    language_model_scores,
    similar_lines_removed,
    repeated_passages_removed,
    trigram_groups,
    embedding_groups,
    source_mix,
    packed_pieces,
    token_file_index,
)


def get_duckdb_sql(name: str) -> str:
    """Return a query's equivalent DuckDB SQL. Use ``<name>.partial`` for only its fixed columns."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
