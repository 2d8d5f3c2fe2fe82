"""Weighted mixing of data sources using systematic sampling.

Both steps use prefix sums: one over the sources and one over each source's documents. They run as
sliced windows, so a single task limits neither the number of sources nor the size of any source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.llm.columns import nest_row, document_key, unnest_row, word_count
from gradelake.llm.workspace import Workspace, materialize_for_application
from gradelake.operators.joins import join_lookup
from gradelake.operators.running import group_sum, sum_before, with_window_aggregates

SourceWeights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact in any order, so each boundary is crossed once regardless of partitioning.
_COPIES_TYPE = "decimal(15, 12)"
_RESOLUTION = 10**12


def plan_mix(
    documents: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row, given its ``doc_id``, ``source`` and ``size``.

    ``budget`` times the total size is allocated to sources in proportion to ``weights``. Weights
    are either a mapping by source name, defaulting to 0, or a sequence assigned cyclically to the
    sources in code point order, nulls last. Each target is capped at ``max_epochs`` times its
    source's size; the excess is redistributed by weight to the other sources, up to their caps.

    A row's expected number of copies is target / source size. These are accumulated per source from
    a random offset, and a row is sampled once for each integer that its running total crosses. Rows
    are ordered by size, so a source deviates from its target by less than its largest row.

    Returns all input rows and columns, plus ``source_size``, ``target``, ``copies`` and ``taken``
    (copies times size). Results are deterministic for a given ``seed``, regardless of partitioning.
    Null is treated as its own source, null and negative sizes count as 0, and sources of size 0 are
    not sampled. Rows with null or duplicate ids are sampled normally; rows with the same source,
    size and id may swap counts between runs.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget < 0
        or not 0 < max_epochs < 1000
    ):
        raise ValueError(
            "Give weights and a budget from 0, and max_epochs between 0 and 1000."
        )
    source = F.col("source").cast("string")
    with Workspace() as workspace:
        df = workspace.store(
            nest_row(
                documents,
                # Wrap the join key in a struct to make the join null-safe.
                origin=F.struct(source.isNull().alias("unknown"), source.alias("name")),
                amount=F.greatest(F.col("size").cast("long"), F.lit(0)),
            )
        )
        source_sizes = df.groupBy("origin").agg(F.sum("amount").alias("source_size"))
        targets = workspace.store(
            _compute_target_sizes(
                workspace.store(source_sizes), weights, budget, max_epochs
            )
        )
        df = df.withColumns(
            {"id": F.col("row.doc_id"), "lot": _seeded_hash("row.doc_id", seed)}
        )
        df = materialize_for_application(
            join_lookup(df, targets, ["origin"], spread_by=["lot"])
        )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES_TYPE
    )
    df = with_window_aggregates(
        df, ["origin"], ["amount", "lot", "id"], before=sum_before(expected_copies)
    )
    offset = (
        F.pmod(_seeded_hash("origin", seed), F.lit(_RESOLUTION)) / _RESOLUTION
    ).cast(_COPIES_TYPE)
    interval_start = F.col("before").cast("decimal(30, 12)") + offset
    copies = (F.floor(interval_start + expected_copies) - F.floor(interval_start)).cast(
        "int"
    )
    return unnest_row(
        df,
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=copies,
        taken=copies * F.col("amount"),
    )


def mix_documents(
    documents: DataFrame,
    weights: SourceWeights,
    size: Column | None = None,
    **plan_options: float,
) -> DataFrame:
    """Replicate each document according to :func:`plan_mix`, adding a zero-based ``copy`` index.

    ``size`` defaults to the word count. The plan is computed on narrow rows, so texts are shuffled
    only once. Rows with the same id, text and source are deduplicated and their copies are summed.
    """
    key = F.struct(document_key().alias("document"), "source")
    size = word_count("text") if size is None else size
    document_sizes = documents.select(
        "doc_id", "source", size.alias("size"), key.alias("key")
    )
    copy_counts = (
        plan_mix(document_sizes, weights, **plan_options)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    deduplicated = (
        nest_row(documents, key=key).groupBy("key").agg(F.first("row").alias("row"))
    )
    sampled = deduplicated.join(copy_counts.filter("copies > 0"), "key")
    return unnest_row(
        sampled, copy=F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _seeded_hash(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)


def _with_source_weights(source_sizes: DataFrame, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = source_sizes.sparkSession.createDataFrame(
            [((name is None, name), float(weight)) for name, weight in weights.items()],
            "origin struct<unknown: boolean, name: string>, weight double",
        )
        return source_sizes.join(weights_df, "origin", "left").fillna({"weight": 0.0})
    ranked = with_window_aggregates(
        source_sizes, ["corpus"], ["origin"], rank=sum_before(F.lit(1))
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def _compute_target_sizes(
    source_sizes: DataFrame, weights: SourceWeights, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling: equal size per unit weight, up to each source's cap.

    Sources saturate in order of cap / weight. Assuming that the first k are capped gives a lower
    bound on the fill level of the rest, which is exact for the true k. The fill level is therefore
    the maximum of these bounds, and no iteration is needed.
    """
    sources = _with_source_weights(source_sizes.withColumn("corpus", F.lit(0)), weights)
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    sources = with_window_aggregates(
        sources.withColumn("cap", cap).withColumn(
            "full_at", F.try_divide("cap", "weight")
        ),
        ["corpus"],
        ["full_at", "origin"],
        caps_before=sum_before("cap"),
        weight_before=sum_before("weight"),
        all_weight=group_sum("weight"),
        all_size=group_sum("source_size"),
    )
    remaining_budget = F.col("all_size") * float(budget) - F.col("caps_before")
    candidate_levels = F.try_divide(
        remaining_budget, F.col("all_weight") - F.col("weight_before")
    )
    fill_level = F.coalesce(sources.agg(F.max(candidate_levels)).scalar(), F.lit(0.0))
    target = F.least("cap", fill_level * F.col("weight"))
    return sources.select("origin", "source_size", target.alias("target"))
