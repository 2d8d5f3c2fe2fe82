"""Builders for small test inputs. All names, addresses and messages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gradelake.operators.topics import DEFAULT_TOPIC_PREFIX
from gradelake.schemas import (
    BRONZE_SCHEMA,
    PROCESSED_AT,
    TABLE_SCHEMAS,
    Dimension,
    SourceTable,
)
from gradelake.sources.tables import read_table_stream

START = datetime(2025, 3, 6, tzinfo=UTC)

_offsets = count(1)


def at(
    seconds: float = 0, minutes: float = 0, hours: float = 0, days: float = 0
) -> datetime:
    return START + timedelta(seconds=seconds, minutes=minutes, hours=hours, days=days)


def make_arrow_table(schema: StructType, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [(field.name, to_arrow_type(field.dataType)) for field in schema]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: StructType | str, records: Iterable
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, records))


def silver(
    spark: SparkSession, table: SourceTable | Dimension, *records: dict
) -> DataFrame:
    timestamped_records = [{PROCESSED_AT: at(days=-30), **record} for record in records]
    return make_df(spark, TABLE_SCHEMAS[table.name], timestamped_records)


def bronze(spark: SparkSession, *messages: dict) -> DataFrame:
    return make_df(spark, BRONZE_SCHEMA, messages)


def collect_ordered_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*[table[name].to_pylist() for name in columns or df.columns]))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    collected = collect_ordered_rows(df, *columns)
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def make_cdc_envelope(
    op: str, ts_ms: int, image: dict, before: dict | None = None
) -> str:
    images = (
        {"before": image, "after": None}
        if op == "d"
        else {"before": before, "after": image}
    )
    return json.dumps({**images, "op": op, "ts_ms": ts_ms}, default=datetime.isoformat)


def message(value: str | None, topic: str = "cdc.app.tests", **columns) -> dict:
    """Build a bronze row, using the next offset unless one is given."""
    ingested_at = columns.pop("landed", START)
    return {
        "value": value,
        "topic": topic,
        "partition": 0,
        "offset": next(_offsets),
        "kafka_timestamp": ingested_at,
        "ingestion_timestamp": ingested_at,
        **columns,
    }


def change(
    table: SourceTable, op: str, ts_ms: int, landed: datetime = START, **image
) -> dict:
    return message(
        make_cdc_envelope(op, ts_ms, image),
        DEFAULT_TOPIC_PREFIX + table.name,
        landed=landed,
    )


def to_broker_record(landed: dict) -> dict:
    """Convert a bronze row to a raw Kafka record."""
    key, value = landed.get("key"), landed["value"]
    return {
        **landed,
        "key": None if key is None else key.encode(),
        "value": None if value is None else value.encode(),
        "timestamp": landed["kafka_timestamp"],
    }


def write_tables(folder: Path, tables: dict[str, Sequence[dict]]) -> Path:
    """Write every known table to ``folder`` as Parquet. Tables not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


class FileStreamSource:
    """A file-based streaming source to which a test adds one Parquet file per batch."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = BRONZE_SCHEMA
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._numbers = count()
        folder.mkdir()

    def add(self, *records: dict) -> FileStreamSource:
        staging_path = self.folder / "_pending"
        pq.write_table(make_arrow_table(self.schema, records), staging_path)
        staging_path.rename(self.folder / f"{next(self._numbers):04d}.parquet")
        return self

    def stream(self, file_by_file: bool = True) -> DataFrame:
        max_files_per_trigger = 1 if file_by_file else None
        return read_table_stream(
            self.spark, str(self.folder), self.schema, max_files_per_trigger
        )
