"""Near-duplicate line removal using an exact set-similarity join, in Spark SQL functions only.

The join implements PPJoin (Xiao et al., 2008). Each line's words are sorted in a global order,
rarest first. Two similar lines must then share a word in their prefixes (prefix filter), be close
in size (length filter), and have enough words remaining after the first shared one (positional
filter). Parity bitmaps (Sandes et al., 2020) further bound their difference. The filters produce
no false negatives, and the remaining candidates are verified by exact Jaccard similarity.

Deduplication only needs to know whether an earlier match exists, so the similarity joins are
semi-joins that stop at the first match. Large duplicate clusters are never expanded into pairs.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.columns import (
    WORD_PATTERN,
    nest_row,
    with_non_inlined_column,
    document_key,
    similarity_ratio,
    unnest_row,
)
from gradelake.llm.workspace import Workspace, materialize_for_application
from gradelake.operators.joins import estimate_input_bytes, join_lookup

MAX_FREQUENCY_BUCKETS = 1 << 20
_STORED_BYTES_PER_BUCKET = 2048
_LEVELS_PER_DOUBLING = 3
_SIZE_CLASS_RATIO = 2.5
_OTHER_WHITESPACE = "\t\v\f\r"
_NARROW_BITMAP, _WIDE_BITMAP = 2, 4


def remove_similar_lines(
    documents: DataFrame, threshold: float = 0.8, block_size: int = 8192
) -> DataFrame:
    """Remove lines that are near-duplicates of any earlier line.

    Two lines match if their sets of lowercased words have a Jaccard similarity of at least
    ``threshold``. Words are compared by 64-bit hash. Lines are ordered by ``doc_id``, nulls last,
    then by position. The earlier line may be in the same document, and may itself be removed.

    Returns all input rows and columns, with ``text`` deduplicated and the zero-based indices of the
    dropped lines in ``removed_lines``. Blank lines are kept, and null and empty texts are returned
    unchanged. Rows with the same id and text count as one document and get the same result; other
    rows that share an id are ordered by text hash. There is no limit on line or text length.

    Each word's posting list is split into blocks of about ``block_size`` entries to mitigate skew
    from frequent words. This does not affect the result.
    """
    ratio = similarity_ratio(threshold)
    texts = documents.select(document_key().alias("document"), "text")
    with Workspace() as workspace:
        lines = workspace.store(_hash_lines(texts), compress=False)
        distinct_lines = workspace.store(
            _deduplicate_lines(lines, ratio), compress=False
        )
        workspace.release(lines)
        hot_tokens = workspace.store(_find_hot_tokens(distinct_lines, block_size))
        candidate_positions = workspace.store(
            _find_candidate_positions(distinct_lines, hot_tokens, ratio)
        )
        candidates = workspace.store(
            _with_words(distinct_lines.join(candidate_positions, "line_id"), texts)
        )
        duplicate_ids = _find_near_duplicate_lines(
            candidates, hot_tokens, ratio, workspace
        )
        retained_lines = materialize_for_application(
            distinct_lines.join(duplicate_ids, "line_id", "left_anti")
            .groupBy("place.document")
            .agg(F.collect_list("place.line_number").alias("kept"))
        )
    return _rebuild_texts(documents, retained_lines)


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and replace whitespace other than line feeds with spaces."""
    # Searching or splitting on a literal character is several times faster than using a regex.
    has_other_space = reduce(or_, map(text.contains, _OTHER_WHITESPACE))
    normalized = F.regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    return F.lower(F.when(has_other_space, normalized).otherwise(text))


def _word_set(line: Column) -> Column:
    """Return the distinct 64-bit word hashes of a normalized line."""
    hashes = F.transform(F.split(line, " "), lambda word: F.xxhash64(word))
    return F.array_except(hashes, F.array(F.xxhash64(F.lit(""))))


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each line's location, its 96-bit digest, and a 32-bit token per distinct word."""
    exploded = F.posexplode(F.split(_normalize_text(F.col("text")), "\n"))
    tokens = F.transform(
        _word_set(F.col("line")), lambda word: F.shiftright(word, 32).cast("int")
    )
    return texts.select("document", exploded.alias("line_number", "line")).select(
        F.struct("document", "line_number").alias("place"),
        F.xxhash64("line").alias("digest"),
        F.crc32("line").alias("checksum"),
        tokens.alias("tokens"),
    )


def _build_frequency_table(lines: DataFrame, num_buckets: int) -> Column:
    """Build a byte array holding the :func:`_frequency_level` of each token bucket's line count.

    Token order does not affect the matches, so bucket collisions are safe. Bucketing bounds the
    size of the table sent to every task and avoids a shuffle join of every word with its count.
    """
    token_buckets = lines.selectExpr("explode(tokens) AS token").selectExpr(
        f"token & {num_buckets - 1} AS id"
    )
    all_buckets = lines.sparkSession.range(num_buckets).selectExpr("int(id)")
    counts = token_buckets.union(all_buckets).groupBy("id").count()
    packed = F.sort_array(
        F.collect_list(F.shiftleft("id", 8) + _frequency_level(F.col("count")))
    )
    return counts.agg(F.transform(packed, lambda x: (x % 256).cast("byte"))).scalar()


def _frequency_level(count: Column) -> Column:
    return F.least(F.log2(count) * _LEVELS_PER_DOUBLING, F.lit(127)).cast("int")


def _build_bitmap_columns(hashes_col: str, *flip_exprs: str) -> dict[str, Column]:
    """Build a 64-bit bitmap column per SQL expression, where hash ``w`` flips a bit of ``bits``."""
    return {
        f"bits{index}": F.expr(f"aggregate({hashes_col}, 0L, (bits, w) -> {flip_expr})")
        for index, flip_expr in enumerate(flip_exprs)
    }


def _deduplicate_lines(lines: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the first occurrence of each non-blank line, with its size, bitmap and ``prefix``.

    Each prefix element packs the frequency level in its high 32 bits and the token in its low 32.
    """
    target_buckets = estimate_input_bytes(lines) // _STORED_BYTES_PER_BUCKET
    num_buckets = min(
        MAX_FREQUENCY_BUCKETS, 1 << max(10, target_buckets.bit_length() - 1)
    )
    # nvl makes the elements non-nullable, which lets Spark sort them as primitives.
    sort_key = f"nvl(shiftleft(bigint(rarity[t & {num_buckets - 1}]), 32) | (t & 4294967295), 0)"
    # Including all tokens in the first bitmap is cheaper than filtering; bits1 is XORed out below.
    flip_expr = "bits ^ shiftleft(1L, w)"
    flip_exprs = (flip_expr, f"if(w < 0, {flip_expr}, bits)")
    max_unmatched = (
        f"size(tokens) * {ratio.denominator - ratio.numerator}L div {ratio.denominator}"
    )
    features = {
        "size": F.size("tokens"),
        "prefix": F.expr(
            f"slice(sort_array(transform(tokens, t -> {sort_key})), 1, int({max_unmatched}) + 1)"
        ),
        **_build_bitmap_columns("tokens", *flip_exprs),
    }
    non_blank = lines.filter("size(tokens) > 0")
    line_features = non_blank.withColumn(
        "rarity", _build_frequency_table(lines, num_buckets)
    ).select(
        "digest",
        "checksum",
        F.struct(
            "place", *[value.alias(name) for name, value in features.items()]
        ).alias("line"),
    )
    deduplicated = line_features.groupBy("digest", "checksum").agg(
        F.min("line").alias("line")
    )
    with_ids = deduplicated.select(
        F.monotonically_increasing_id().alias("line_id"), "line.*"
    )
    return with_ids.withColumn("bits0", F.expr("bits0 ^ bits1"))


def _extract_token(packed_expr: str) -> Column:
    return F.expr(f"int(shiftright(shiftleft({packed_expr}, 32), 32))")


def _find_hot_tokens(distinct_lines: DataFrame, block_size: int) -> DataFrame:
    """Find tokens that occur in more than ``block_size`` prefixes, with their block counts."""
    prefix_tokens = distinct_lines.select(F.explode("prefix").alias("ranked"))
    frequent = prefix_tokens.filter(
        F.shiftright("ranked", 32) >= _frequency_level(F.lit(block_size))
    )
    num_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    return (
        frequent.groupBy(_extract_token("ranked").alias("token"))
        .agg(num_blocks)
        .filter("blocks > 1")
    )


def _candidate_pair_condition(ratio: Fraction, bitmap_width: int) -> Column:
    """Build the join condition that similar lines ``a`` and ``b`` meet at their first shared token.

    Similar lines overlap in at least ``ratio / (1 + ratio)`` of their combined size. The condition
    reads the same columns on both sides, so a self-join needs only one shuffle. The bitmap filter
    runs first because it rejects almost every pair.
    """
    num, denom = ratio.numerator, ratio.denominator
    # Doubles are exact at these sizes and avoid overflow checks in the innermost loop.
    hamming_distance = " + ".join(
        f"double(bit_count(a.bits{n} ^ b.bits{n}))" for n in range(bitmap_width)
    )
    total_size = "(double(a.size) + b.size)"
    return F.expr(f"""a.token = b.token
        AND ({hamming_distance}) * {num + denom} <= {total_size} * {denom - num}
        AND a.line_id != b.line_id
        AND least(a.size, b.size) * {denom}D >= greatest(a.size, b.size) * {num}D
        AND least(a.size - a.position, b.size - b.position) * {num + denom}D >= {total_size} * {num}
        AND (a.position = 0 OR a.previous != b.previous)""")


def _entries(lines: DataFrame, positions: Column) -> DataFrame:
    """Explode lines into one row per prefix position, with its token and the previous token."""
    token = _extract_token("prefix[position]")
    previous = _extract_token("prefix[greatest(position - 1, 0)]")
    exploded = lines.withColumn("position", F.explode(positions))
    entries = exploded.select(token.alias("token"), previous.alias("previous"), "*")
    return entries.drop("prefix", "positions")


def _find_candidate_positions(
    distinct_lines: DataFrame, hot_tokens: DataFrame, ratio: Fraction
) -> DataFrame:
    """Find the prefix ``positions`` at which each line passes the filters against another line.

    This pass over narrow rows prunes most lines, so few need their word arrays in the later join.
    Hot-token entries bypass it. Pairs are joined in the size class of the smaller line, so each
    entry is replicated to every class its position allows, usually just one.
    """
    entries = _entries(
        distinct_lines.drop("place"), F.expr("sequence(0, size(prefix) - 1)")
    )
    cold_entries, hot_entries = (
        join_lookup(entries, hot_tokens, ["token"], how, spread_by=["line_id"])
        for how in ("left_anti", "left_semi")
    )
    num, denom = ratio.numerator, ratio.denominator
    min_size = f"(size * {num}L + {denom - 1}) div {denom}"
    max_size = f"least(size, (size - position) * {num + denom}L div {num} - size)"
    min_class, max_class = (
        f"int(log({_SIZE_CLASS_RATIO}, {size}))" for size in (min_size, max_size)
    )
    bucketed = cold_entries.withColumn(
        "class", F.expr(f"explode(sequence({min_class}, {max_class}))")
    )
    # A single numeric join key lets Spark use radix sort.
    bucketed = bucketed.withColumn("token", F.expr("token ^ hash(class)")).drop("class")
    join_condition = _candidate_pair_condition(ratio, _NARROW_BITMAP)
    candidates = bucketed.alias("a").join(
        bucketed.alias("b").hint("merge"), join_condition, "left_semi"
    )
    positions = F.collect_list("position").alias("positions")
    return candidates.unionByName(hot_entries).groupBy("line_id").agg(positions)


def _with_words(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Join lines back to their source texts to add ``words`` and a wider bitmap."""
    line_structs = F.collect_list(
        F.struct("line_id", "place", "size", "prefix", "positions")
    )
    lines_by_document = lines.groupBy("place.document").agg(line_structs.alias("own"))
    joined = with_non_inlined_column(
        texts.join(lines_by_document, "document"), "lines", F.split("text", "\n")
    )
    line_expr = "struct(each AS each, lines[each.place.line_number] AS line)"
    lines = joined.selectExpr(f"inline(transform(own, each -> {line_expr}))")
    words = _word_set(_normalize_text(F.col("line")))
    tokenized = with_non_inlined_column(lines, "words", words).select("each.*", "words")
    flip_expr = (
        "if(shiftrightunsigned(w, 62) = {}, bits ^ shiftleft(1L, int(w & 63)), bits)"
    )
    return tokenized.withColumns(
        _build_bitmap_columns("words", *map(flip_expr.format, range(_WIDE_BITMAP)))
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, hot_tokens: DataFrame, ratio: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the ``line_id`` of every line that matches an earlier line. Ids may repeat.

    Each line first probes its own block of each posting list, which resolves almost all lines in a
    near-duplicate cluster. Only the unmatched lines then probe the other blocks.
    """
    entries = _entries(candidates, F.col("positions"))
    entries = join_lookup(entries, hot_tokens, ["token"], "left", spread_by=["line_id"])
    entries = entries.withColumn(
        "block", F.expr("pmod(xxhash64(place), nvl(blocks, 1))")
    )
    join_condition = _candidate_pair_condition(ratio, _WIDE_BITMAP) & F.expr(
        f"""a.block = b.block AND b.place < a.place
        AND size(array_intersect(a.words, b.words)) * {ratio.numerator + ratio.denominator}L
            >= (a.size + b.size) * {ratio.numerator}L"""
    )

    def find_matches(probes: DataFrame, index: DataFrame) -> DataFrame:
        matches = probes.alias("a").join(
            index.alias("b").hint("merge"), join_condition, "left_semi"
        )
        return matches.select("line_id")

    same_block_matches = find_matches(entries, entries)
    if hot_tokens.isEmpty():
        return same_block_matches
    same_block_matches = workspace.store(same_block_matches)
    hot_entries = entries.filter("blocks > 1")
    cross_block_probes = hot_entries.join(
        same_block_matches, "line_id", "left_anti"
    ).withColumn(
        "block", F.explode(F.expr("array_remove(sequence(0L, blocks - 1), block)"))
    )
    return same_block_matches.union(find_matches(cross_block_probes, hot_entries))


def _rebuild_texts(documents: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its retained lines and its blank lines."""
    df = nest_row(documents, document=document_key()).join(
        retained_lines, "document", "left"
    )
    df = with_non_inlined_column(
        df, "lines", F.split(F.coalesce("row.text", F.lit("")), "\n")
    )
    line_numbers = "sequence(0, size(lines) - 1)"
    duplicate_or_blank = F.expr(f"array_except({line_numbers}, nvl(kept, array()))")
    df = with_non_inlined_column(
        df,
        "removed",
        F.filter(duplicate_or_blank, lambda n: F.col("lines")[n].rlike(WORD_PATTERN)),
    )
    output_lines = f"transform(array_except({line_numbers}, removed), n -> lines[n])"
    text = F.when(F.size("removed") > 0, F.array_join(F.expr(output_lines), "\n"))
    return unnest_row(
        df, text=text.otherwise(F.col("row.text")), removed_lines=F.col("removed")
    )
