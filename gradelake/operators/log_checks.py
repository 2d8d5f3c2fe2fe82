"""Health checks on a bronze log: duplicates, offset gaps, ingestion lag and schema drift."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from gradelake.functions.strict_json import extract_field_types
from gradelake.functions.times import MICROS_PER_SECOND, seconds_between
from gradelake.operators.changes import LOG_ORDER, parse_table_changes, valid_changes
from gradelake.operators.joins import HotKeys, join_lookup
from gradelake.operators.running import max_before, previous_row, with_window_aggregates
from gradelake.schemas import BRONZE_SCHEMA, MESSAGE_KEY, STRING, SourceTable


def deduplicate_messages(log_df: DataFrame) -> DataFrame:
    """Return one row per message, with a ``copies`` count and an ``is_resend`` flag.

    A resend has the same value as an earlier message in its topic. Values are compared by
    SHA-256 digest so that payloads are shuffled only once.
    """
    content_keys = ["topic", "digest"]
    position = F.struct("kafka_timestamp", "offset", "partition")
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    digests_df = log_df.filter("value IS NOT NULL").select(
        *MESSAGE_KEY, "kafka_timestamp", digest
    )
    duplicates_df = (
        digests_df.groupBy(*content_keys)
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .filter("first != last")
    )
    hot_keys = HotKeys(digests_df, content_keys)
    resends_df = (
        join_lookup(
            digests_df.distinct(),
            duplicates_df,
            content_keys,
            spread_by=MESSAGE_KEY,
            hot=hot_keys,
        )
        .filter(F.col("first") < position)
        .select(*MESSAGE_KEY, F.lit(True).alias("is_resend"))
    )
    message = F.struct("key", "value", "kafka_timestamp", "ingestion_timestamp")
    return (
        log_df.groupBy(*MESSAGE_KEY)
        .agg(
            F.min_by(message, "ingestion_timestamp").alias("rest"),
            F.count("*").alias("copies"),
        )
        .select("*", "rest.*")
        .join(resends_df, list(MESSAGE_KEY), "left")
        .selectExpr(*BRONZE_SCHEMA.names, "copies", "is_resend IS TRUE AS is_resend")
    )


def find_offset_gaps(log_df: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between each partition's minimum and maximum offset.

    Offsets are packed into 64-bit bitmap words, which reduces shuffled rows by up to 64x.
    """
    bitmap_df = log_df.groupBy(
        "topic", "partition", F.shiftright("offset", 6).alias("word")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(offset & 63))) AS bits"),
        F.max("offset").alias("highest"),
    )
    windowed_df = with_window_aggregates(
        bitmap_df, ["topic", "partition"], ["word"], earlier=previous_row("highest")
    )
    offsets_sql = (
        "filter(sequence(word * 64, highest), at -> getbit(bits, int(at & 63)) = 1)"
    )
    gap_sql = "struct(if(n = 0, earlier.highest, present[n - 1]) AS below, at AS above)"
    return (
        windowed_df.filter("NOT (bits = -1 AND earlier.highest + 1 <=> word * 64)")
        .withColumn("present", F.expr(offsets_sql))
        .selectExpr(
            "topic", "partition", f"inline(transform(present, (at, n) -> {gap_sql}))"
        )
        .filter("below + 1 < above")
        .selectExpr(
            "topic",
            "partition",
            "below + 1 AS first_missing",
            "above - 1 AS last_missing",
            "above - below - 1 AS missing_count",
        )
    )


def ingestion_lag_micros() -> Column:
    """Return the lag between the Kafka timestamp and bronze ingestion, in microseconds."""
    return F.unix_micros("ingestion_timestamp") - F.unix_micros("kafka_timestamp")


def compute_freshness(log_df: DataFrame, now: Column) -> DataFrame:
    """Compute each topic's row count, latest timestamps, ingestion lag and staleness at ``now``."""
    topic_stats_df = log_df.groupBy("topic").agg(
        F.count("*").alias("row_count"),
        F.max("kafka_timestamp").alias("newest_event"),
        F.max("ingestion_timestamp").alias("newest_ingestion"),
        (F.avg(ingestion_lag_micros()) / MICROS_PER_SECOND).alias("avg_lag_seconds"),
        (F.max(ingestion_lag_micros()) / MICROS_PER_SECOND).alias("max_lag_seconds"),
    )
    return topic_stats_df.withColumn(
        "staleness_seconds", seconds_between("newest_event", now)
    )


def count_late_changes(log_df: DataFrame) -> DataFrame:
    """Count, per topic, changes ingested in a later batch than a newer change to the same row."""
    # Each batch is sorted by commit time, so a higher preceding ts_ms implies an earlier batch.
    order_by = ["ingestion_timestamp", *LOG_ORDER]
    changes_df = valid_changes(log_df).select("topic", "id", *order_by).distinct()
    windowed_df = with_window_aggregates(
        changes_df, ["topic", "id"], order_by, ahead=max_before("ts_ms")
    )
    is_stale = F.col("ahead") > F.col("ts_ms")
    return windowed_df.groupBy("topic").agg(
        F.count("*").alias("changes"),
        F.count_if(is_stale).alias("stale_changes"),
        F.count_distinct(F.when(is_stale, F.col("id"))).alias("stale_ids"),
        F.max(F.when(is_stale, F.try_subtract("ahead", "ts_ms"))).alias(
            "max_lateness_ms"
        ),
    )


def find_before_image_mismatches(log_df: DataFrame, source: SourceTable) -> DataFrame:
    """Find updates whose before image differs from the image of the row's previous change.

    A mismatch means an intermediate change was lost or rejected. Only values that are non-null
    in both images are compared, since a field with the wrong type is parsed as null.
    """
    changes_df = (
        parse_table_changes(log_df, source)
        .select("id", *LOG_ORDER, "op", "image", "before")
        .distinct()
    )
    windowed_df = with_window_aggregates(
        changes_df, ["id"], LOG_ORDER, earlier=previous_row("ts_ms", "image")
    )
    diff_exprs = [
        F.when(F.col("before")[name] != F.col("earlier.image")[name], name)
        for name in source.image.names
    ]
    return (
        windowed_df.filter("op = 'u'")
        .select(
            "id",
            "partition",
            "offset",
            "ts_ms",
            F.col("earlier.ts_ms").alias("previous_ts_ms"),
            F.array_compact(F.array(*diff_exprs)).alias("differing_columns"),
        )
        .filter("size(differing_columns) > 0")
    )


def profile_fields(log_df: DataFrame) -> DataFrame:
    """Report how often and when each field and JSON type occurs in valid upserts, declared or not."""
    # There are few distinct image schemas, so aggregate by schema before exploding the fields.
    schemas_df = (
        valid_changes(log_df)
        .filter("op != 'd'")
        .select(
            *MESSAGE_KEY,
            "ts_ms",
            F.to_json(extract_field_types("value", "after")).alias("shape"),
        )
        .distinct()
        .groupBy("topic", "shape")
        .agg(
            F.count("*").alias("n"),
            F.min("ts_ms").alias("first"),
            F.max("ts_ms").alias("last"),
        )
    )
    fields = F.explode(F.from_json("shape", MapType(STRING, STRING)))
    return (
        schemas_df.select("*", fields.alias("field_name", "json_type"))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.sum("n").alias("messages"),
            F.min("first").alias("first_ts_ms"),
            F.max("last").alias("last_ts_ms"),
        )
    )


def find_hot_message_keys(log_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for roughly ``min_share`` or more of their topic's keyed messages.

    Shuffles one frequent-items sketch per topic and task instead of all distinct keys. The
    estimation error is less than a quarter of ``min_share``, so every key that reaches
    ``min_share`` is reported and keys below half of it never are.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(32 / min_share)
    sketch = F.expr(f"approx_top_k(key, {top_k}, {max_items_tracked}) AS top")
    return (
        log_df.filter("key IS NOT NULL")
        .groupBy("topic")
        .agg(F.count("*").alias("topic_rows"), sketch)
        .selectExpr("topic", "inline(top) AS (key, estimated_rows)", "topic_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("topic_rows"))
    )
