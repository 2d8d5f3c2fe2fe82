"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.llm.columns import WORD_PATTERN
from gradelake.llm.line_dedup import remove_similar_lines
from gradelake.llm.mixing import mix_documents
from gradelake.llm.ngram_join import drop_similar_documents
from gradelake.llm.packing import split_into_pieces, pack_pieces
from gradelake.llm.queries import SOURCE_WEIGHTS, read_documents
from gradelake.llm.repetition import evaluate_repetition
from gradelake.llm.tokenization import load_vocabulary
from gradelake.llm.workspace import Workspace, materialize_for_application

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have under 20 words, including null and empty texts."""
    return evaluate_repetition(docs.select(COLUMNS)).filter("kept").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    deduped_df = remove_similar_lines(docs.select(COLUMNS))
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles.

    Keeps the lowest id in each cluster and collapses duplicate rows into one. Texts without words
    are not clustered and are retained.
    """
    return drop_similar_documents(docs.select(COLUMNS), shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) documents to match the source weights 1, 2, 3, 1, ...

    Weights apply to word counts, and the null source sorts last. Copies keep their ``doc_id``.
    """
    return mix_documents(docs.select(COLUMNS), SOURCE_WEIGHTS).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and pack those into 1,024-token sequences.

    Returns one row per piece of each input row, with its token ids and position in a sequence.
    A null or empty text yields only the end-of-document token.
    """
    packed_df = pack_pieces(split_into_pieces(docs, load_vocabulary(spark)))
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_repetitive),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        docs, materialized = read_documents(spark, sf_dir), []
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*materialized)
            materialized = [docs]
        return materialize_for_application(final_stage(spark, docs, sf_dir))
