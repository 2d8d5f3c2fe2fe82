"""License notice detection using MinHash LSH over sliding windows, in Spark SQL functions only.

Texts and templates are split into sliding windows of a few two-word shingles, with a stride of one
word. Each window gets a banded MinHash signature. A band collision makes a template a candidate and
gives its estimated start position in the text. Candidates are then verified by exact containment:
the fraction of the template's shingles that occur around that position.

The template band index is small enough to send to every task, so texts are never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gradelake.functions.columns import text_literal
from gradelake.llm.columns import (
    nest_row,
    with_non_inlined_column,
    similarity_ratio,
    unnest_row,
)
from gradelake.llm.license_templates import TEMPLATES, Template

MAX_TEMPLATE_WORDS = 50_000
MIN_TEMPLATE_WORDS = 3
WINDOW_WORDS = 5
ROWS_PER_BAND = 2
_BANDS_PER_BUCKET = 4

# Jaccard similarity between the shortest allowed template and a window that contains it.
MIN_SIMILARITY = (MIN_TEMPLATE_WORDS - 1) / (WINDOW_WORDS - 1)


def min_lsh_bands(miss_probability: float) -> int:
    """Return the minimum number of bands that meets ``miss_probability`` at ``MIN_SIMILARITY``."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(MIN_SIMILARITY**ROWS_PER_BAND))
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Find text spans that contain at least ``min_containment`` of a license template's shingles.

    Words are lowercased runs of letters and digits, so punctuation, line wraps and comment markers
    are ignored. If a notice preserves five consecutive words of its template, or all of a shorter
    template, the probability of a false negative is at most ``miss_probability``.

    Returns all input rows and columns, plus the sorted distinct ``licenses`` and their ``notices``:
    ``license``, ``terms``, ``containment`` and the half-open word range ``start`` to ``end``. Only
    the best match per template is reported. When notices overlap, e.g. two versions of a license,
    the one with more matching shingles is kept. Null and empty texts yield empty arrays. Each row's
    full text is scanned independently, regardless of its id or any duplicate rows.

    Templates are sent to every task, so they are limited to ``MAX_TEMPLATE_WORDS`` words in total.
    """
    ratio = similarity_ratio(min_containment)
    num_bands = min_lsh_bands(miss_probability)
    templates_df = _tokenize_templates(documents.sparkSession, templates)
    template_words = _checked(templates_df.collect())
    template_ngrams = {
        " ".join(words[i : i + MIN_TEMPLATE_WORDS])
        for words in template_words
        for i in range(len(words) - MIN_TEMPLATE_WORDS + 1)
    }

    num_buckets = num_bands * sum(map(len, template_words)) // _BANDS_PER_BUCKET + 1
    df = with_non_inlined_column(nest_row(documents), "words", _words("row.text"))
    df = df.withColumn(
        "index", _build_band_index(templates_df, num_bands, num_buckets)
    ).select(
        "row",
        "words",
        _find_candidates(
            _candidate_window_starts(template_ngrams), num_bands, num_buckets
        ).alias("candidates"),
    )
    scored = _score_candidates(
        F.col("candidates"), _build_template_catalog(templates, template_words)
    )
    verified = F.filter(
        scored,
        lambda score: score.shared * ratio.denominator
        >= score.wanted * ratio.numerator,
    )
    df = with_non_inlined_column(df, "found", F.sort_array(verified))
    df = with_non_inlined_column(df, "best", F.expr(_BEST_PER_TEMPLATE_SQL))
    df = with_non_inlined_column(df, "notices", F.expr(_RESOLVE_OVERLAPS_SQL))
    licenses = F.sort_array(F.array_distinct("notices.license"))
    return unnest_row(df, licenses=licenses, notices=F.col("notices"))


_BEST_PER_TEMPLATE_SQL = (
    "filter(found, (each, n) -> n = 0 OR found[n - 1].template != each.template)"
)
_RESOLVE_OVERLAPS_SQL = """transform(
    filter(best, each -> NOT exists(best, other ->
        other.start < each.end AND each.start < other.end
        AND array(-other.shared, other.wanted, other.template)
            < array(-each.shared, each.wanted, each.template))),
    each -> named_struct(
        'license', each.license, 'terms', each.terms, 'containment', each.shared / each.wanted,
        'start', each.start, 'end', each.end))"""


def _words(text_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[^\p{L}\p{N}]+"), ""
    )


def _shingles(words: Column) -> Column:
    count = F.size(words) - 1
    return F.zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    texts = F.from_json(F.lit(json.dumps([t.text for t in templates])), "array<string>")
    templates_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(texts).alias("template", "text")
    )
    return with_non_inlined_column(templates_df, "words", _words("text"))


def _checked(template_rows: list[Row]) -> list[list[str]]:
    template_words = [row["words"] for row in sorted(template_rows)]
    if min(map(len, template_words), default=0) < MIN_TEMPLATE_WORDS:
        raise ValueError(f"Give templates of {MIN_TEMPLATE_WORDS} words or more.")
    if sum(map(len, template_words)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates may have {MAX_TEMPLATE_WORDS} words in all; scan in parts."
        )
    return template_words


def _candidate_window_starts(template_ngrams: set[str]) -> Column:
    """Return the start positions of the text windows that begin with a template n-gram.

    This includes every window covered by the recall guarantee. Skipping the remaining windows
    avoids almost all of the hashing.
    """
    ngrams = ", ".join(map(text_literal, sorted(template_ngrams)))
    first_words = ", ".join(
        map(text_literal, sorted({ngram.split(" ")[0] for ngram in template_ngrams}))
    )
    prefix_sql = f"word IN ({first_words}) AND concat_ws(' ', slice(words, n + 1, {MIN_TEMPLATE_WORDS}))"
    starts_sql = f"transform(words, (word, n) -> if({prefix_sql} IN ({ngrams}), n, -1))"
    return F.expr(f"array_remove({starts_sql}, -1)")


def _hash_windows(starts: Column, num_bands: int) -> Column:
    """Return the ``start`` and LSH ``bands`` of the window at each given position in ``words``."""

    def hash_shingles(start: Column) -> Column:
        shingles = _shingles(F.slice("words", start + 1, WINDOW_WORDS))
        hashes = F.transform(shingles, lambda shingle: F.xxhash64(shingle))
        return F.struct(start.alias("start"), hashes.alias("hashes"))

    def compute_signature(window: Column) -> Column:
        def minhash(band: Column, row: int) -> Column:
            return F.array_min(
                F.transform(window.hashes, lambda h: F.xxhash64(band, F.lit(row), h))
            )

        def hash_band(band: Column) -> Column:
            return F.xxhash64(*[minhash(band, row) for row in range(ROWS_PER_BAND)])

        band_hashes = F.transform(F.sequence(F.lit(1), F.lit(num_bands)), hash_band)
        return F.struct(window.start.alias("start"), band_hashes.alias("bands"))

    return F.transform(F.transform(starts, hash_shingles), compute_signature)


def _build_band_index(
    templates_df: DataFrame, num_bands: int, num_buckets: int
) -> Column:
    """Build an array-backed hash table of ``band`` to its window's ``template`` and ``offset``."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)))
    entries = (
        templates_df.select("template", F.inline(_hash_windows(starts, num_bands)))
        .selectExpr("template", "start AS offset", "explode(bands) AS band")
        .selectExpr(
            f"pmod(band, {num_buckets}) AS id",
            "struct(band, template, offset) AS entry",
        )
    )
    padded = entries.unionByName(
        templates_df.sparkSession.range(num_buckets), allowMissingColumns=True
    )
    buckets = padded.groupBy("id").agg(F.collect_list("entry").alias("entries"))
    return buckets.selectExpr(
        "sort_array(collect_list(struct(id, entries))).entries"
    ).scalar()


def _find_candidates(starts: Column, num_bands: int, num_buckets: int) -> Column:
    """Probe ``index`` and return each candidate ``template`` with its estimated ``begin``."""

    def probe_window(window: Column) -> Column:
        def pack_candidate(entry: Column) -> Column:
            # Pack into a long: array_distinct runs in linear time on numbers, but not on structs.
            return (window.start - entry.offset).cast(
                "long"
            ) * MAX_TEMPLATE_WORDS + entry.template

        def probe_band(band: Column) -> Column:
            bucket = F.col("index")[F.pmod(band, F.lit(num_buckets))]
            return F.transform(
                F.filter(bucket, lambda entry: entry.band == band), pack_candidate
            )

        return F.array_distinct(F.flatten(F.transform(window.bands, probe_band)))

    def unpack_candidate(packed: Column) -> Column:
        template = (
            F.pmod(packed, F.lit(MAX_TEMPLATE_WORDS)).cast("int").alias("template")
        )
        return F.struct(
            template, F.floor(packed / MAX_TEMPLATE_WORDS).cast("int").alias("begin")
        )

    packed_candidates = F.flatten(
        F.transform(_hash_windows(starts, num_bands), probe_window)
    )
    return F.transform(F.array_distinct(packed_candidates), unpack_candidate)


def _build_template_catalog(
    templates: Sequence[Template], template_words: list[list[str]]
) -> Column:
    """Build a constant array of each template's license, terms, length and distinct shingles."""
    entries = [
        {
            "license": template.license,
            "terms": template.terms,
            "n_words": len(words),
            "shingles": sorted({" ".join(pair) for pair in pairwise(words)}),
        }
        for template, words in zip(templates, template_words)
    ]
    schema = "array<struct<license: string, terms: string, n_words: int, shingles: array<string>>>"
    return F.from_json(F.lit(json.dumps(entries)), schema)


def _score_candidates(candidates: Column, catalog: Column) -> Column:
    """Count the template shingles around each candidate and find the word range they span.

    The search range is padded by a quarter of the template length on each side to allow for
    inserted words. The result structs sort by template, then best match first.
    """

    def extract_context(candidate: Column) -> Column:
        entry = catalog[candidate.template]
        padding = (entry.n_words / 4).cast("int")
        start = F.greatest(candidate.begin - padding, F.lit(0))
        words = F.slice(
            "words", start + 1, candidate.begin + entry.n_words + padding - start
        )
        return F.struct(
            candidate.template.alias("template"),
            entry.alias("entry"),
            start.alias("start"),
            _shingles(words).alias("shingles"),
        )

    def score_context(context: Column) -> Column:
        shared = F.array_intersect(context.shingles, context.entry.shingles)
        first, last = (
            F.array_position(context.shingles, F.try_element_at(shared, F.lit(i)))
            for i in (1, -1)
        )
        return F.struct(
            context.template.alias("template"),
            (-F.size(shared)).alias("order"),
            (context.start + first - 1).alias("start"),
            (context.start + last + 1).alias("end"),
            F.size(shared).cast("long").alias("shared"),
            F.size(context.entry.shingles).cast("long").alias("wanted"),
            context.entry.license.alias("license"),
            context.entry.terms.alias("terms"),
        )

    return F.transform(F.transform(candidates, extract_context), score_context)
