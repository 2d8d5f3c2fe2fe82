"""Parsing of change data capture (CDC) messages.

A message's ``value`` is a JSON envelope with an operation ``op``, the commit time ``ts_ms``
and the row before and after the change. Its *image* is the ``before`` row for a delete, and the
``after`` row otherwise. A message is a *valid change* when the envelope is one well-formed object
with a known operation, an integer timestamp and an image, which has an integer ``id`` if its table
declares one. Any other field that is missing or has the wrong JSON type is parsed as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradelake.functions import strict_json
from gradelake.functions.columns import ColumnOrName
from gradelake.functions.strict_json import strict_cast_sql, wire_type
from gradelake.operators.frames import last_per_key
from gradelake.operators.joins import is_broadcastable
from gradelake.operators.topics import filter_by_tables
from gradelake.schemas import (
    LONG,
    MESSAGE_KEY,
    STRING,
    SourceTable,
    extend_schema,
    has_integer_id,
    struct_of,
)

# Sort keys that put changes in commit order, regardless of arrival order.
LOG_ORDER = ("ts_ms", "offset", "partition")

_ID_ONLY_SCHEMA = struct_of(id=LONG)
_ROW_IMAGE_SQL = "if(message.op = 'd', message.before, message.after)"
# The operations are c for create, r for a snapshot read, u for update and d for delete.
_REJECT_REASON_SQL = f"""
    CASE
        WHEN message IS NULL THEN 'malformed'
        WHEN (message.op IN ('c', 'r', 'u', 'd')) IS NOT TRUE THEN 'unknown_op'
        WHEN message.ts_ms IS NULL THEN 'missing_time'
        WHEN {_ROW_IMAGE_SQL} IS NULL THEN 'missing_image'
        WHEN {{lacks_id}} THEN 'missing_key'
    END"""


def with_parsed_message(
    log: DataFrame, schema: StructType, json_col: ColumnOrName = "value"
) -> DataFrame:
    """Add ``message``: ``json_col`` parsed with ``schema``, or null if not a single JSON object."""
    if not log.isStreaming and is_broadcastable(log):
        # Messages compress so well that Spark would otherwise run seconds of parsing in one task.
        log = log.repartition(log.sparkSession.sparkContext.defaultParallelism)
    parsed_df = log.withColumn("_parsed", strict_json.parse_object(json_col, schema))
    # The generator blocks predicate pushdown. Without it, every downstream filter on the
    # message would be pushed below the projection and parse the JSON again.
    message = F.explode(F.array(strict_json.extract_parsed_object("_parsed", json_col)))
    return parsed_df.withColumn("message", message).drop("_parsed")


def classify(log: DataFrame, image: StructType = _ID_ONLY_SCHEMA) -> DataFrame:
    """Parse and validate every message except tombstones, which have a null value.

    Adds ``op``, ``ts_ms``, ``id``, the typed structs ``image`` and ``before``, and ``reason``:
    the rejection reason, or null for a valid change.
    """
    row_type = wire_type(image)
    envelope_schema = struct_of(op=STRING, ts_ms=LONG, before=row_type, after=row_type)
    id_sql = f"{_ROW_IMAGE_SQL}.id" if has_integer_id(image) else "NULL"
    reason_sql = _REJECT_REASON_SQL.format(
        lacks_id=f"{has_integer_id(image)} AND {id_sql} IS NULL"
    )
    json_col = strict_json.truncate_long_numbers("value")
    return (
        with_parsed_message(log.filter("value IS NOT NULL"), envelope_schema, json_col)
        .selectExpr(
            "*",
            "message.op",
            "message.ts_ms",
            f"bigint({id_sql}) AS id",
            f"{strict_cast_sql(_ROW_IMAGE_SQL, image)} AS image",
            f"{strict_cast_sql('message.before', image)} AS before",
            f"{reason_sql} AS reason",
        )
        .drop("message")
    )


def valid_changes(log: DataFrame, image: StructType = _ID_ONLY_SCHEMA) -> DataFrame:
    """Return the valid changes from every topic in ``log``, parsed by :func:`classify`."""
    return classify(log, image).filter("reason IS NULL").drop("reason")


def parse_table_changes(log: DataFrame, table: SourceTable) -> DataFrame:
    """Return the valid changes for one table. Other topics are filtered out before parsing."""
    return valid_changes(filter_by_tables(log, table), table.image)


def unwrap_change_payloads(log: DataFrame) -> DataFrame:
    """Extract valid changes from messages of the form ``{"schema": ..., "payload": change}``.

    Each message's ``value`` is replaced by its payload.
    """
    payload = strict_json.extract_object_json(
        F.col("message.payload"), "value", "payload"
    )
    wrapped_df = with_parsed_message(log, struct_of(payload=STRING))
    return valid_changes(wrapped_df.withColumn("value", payload).drop("message"))


def parse_envelopes(log: DataFrame) -> DataFrame:
    """Return one row per message with its envelope fields, leaving the images as JSON strings."""
    header_schema = struct_of(
        op=STRING, ts_ms=LONG, source=struct_of(db=STRING, table=STRING)
    )
    image_cols = {
        f"{name}_json": strict_json.extract_object_json(
            F.col("message")[name], "value", name
        )
        for name in ("before", "after")
    }
    return (
        with_parsed_message(
            log, extend_schema(wire_type(header_schema), before=STRING, after=STRING)
        )
        .withColumns(
            {"header": F.expr(strict_cast_sql("message", header_schema)), **image_cols}
        )
        .selectExpr(
            *MESSAGE_KEY,
            "header.op",
            "header.ts_ms",
            "header.source.db AS source_db",
            "header.source.table AS source_table",
            "before_json IS NOT NULL AS has_before",
            "after_json IS NOT NULL AS has_after",
            *image_cols,
        )
    )


def build_change_feed(
    log: DataFrame, table: SourceTable, previous: tuple[str, ...] = ()
) -> DataFrame:
    """Build a flattened feed of one table's upserts and deletes, with one row per message.

    Each column named in ``previous`` also gets a ``previous_<name>`` column with its prior value.
    """
    return (
        parse_table_changes(log, table)
        .selectExpr(
            "partition",
            "offset",
            "op",
            "if(op = 'd', 'delete', 'upsert') AS action",
            "ts_ms",
            "ingestion_timestamp AS event_timestamp",
            "image.*",
            *[f"before.{name} AS previous_{name}" for name in previous],
        )
        .dropDuplicates(["partition", "offset"])
    )


def get_last_ingested_changes(log: DataFrame) -> DataFrame:
    """Return the most recently ingested change for each topic and row id.

    Ties on ingestion time are broken by the highest operation code, then by log order.
    """
    changes = valid_changes(log).select(
        "topic", "id", "op", "ts_ms", "partition", "offset", "ingestion_timestamp"
    )
    return last_per_key(
        changes, ["topic", "id"], ["ingestion_timestamp", "op", *LOG_ORDER]
    )
