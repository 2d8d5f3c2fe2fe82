"""Ingestion of broker records into append-only bronze tables, with the payload left unparsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gradelake.files import StoragePath
from gradelake.operators.topics import ROUTE_COL, filter_by_topics, topic_to_route
from gradelake.schemas import (
    BROKER_RECORD_SCHEMA,
    BRONZE_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    STRING,
    extend_schema,
)
from gradelake.sinks.events import EventTable
from gradelake.sources.tables import read_table_stream
from gradelake.streaming.job import StreamJob, configure_stream_writer, read_once

NO_DELAY_INTERVAL = "0 seconds"


def to_messages(records_df: DataFrame) -> DataFrame:
    """Decode the key and value of broker records as strings. Invalid UTF-8 becomes U+FFFD."""
    return records_df.selectExpr(
        "make_valid_utf8(string(key)) AS key",
        "make_valid_utf8(string(value)) AS value",
        *MESSAGE_KEY,
        "timestamp AS kafka_timestamp",
    )


def to_bronze(records_df: DataFrame) -> DataFrame:
    """Decode broker records and add an ingestion timestamp shared by all rows in a batch."""
    return to_messages(records_df).withColumn(
        "ingestion_timestamp", F.current_timestamp()
    )


class BronzeTable:
    """A bronze table at ``path``, also registered in the catalog if ``name`` is given.

    Spark's file sink records the files of each committed batch in a metadata log, which readers
    follow. Each record is therefore ingested exactly once, despite executor failures and restarts.
    """

    schema = BRONZE_SCHEMA

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        self.spark = spark
        self.path = StoragePath(spark, path).qualified()
        self.name = name

    def start(
        self,
        records_df: DataFrame,
        checkpoint: str,
        every: str | None = NO_DELAY_INTERVAL,
    ) -> StreamingQuery:
        """Start ingesting ``records_df``, resuming from ``checkpoint``."""
        writer = configure_stream_writer(self._writer(records_df), checkpoint, every)
        writer = writer.format("parquet").option("path", self.path)
        return writer.toTable(self.name) if self.name else writer.start()

    def catch_up(self, records_df: DataFrame, checkpoint: str) -> DataFrame:
        """Ingest all available records, then stop and return the table."""
        self.start(records_df, checkpoint, every=None).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        return read_table_stream(
            self.spark, self.path, self.schema, max_bytes_per_batch
        )

    def _writer(self, records_df: DataFrame) -> DataStreamWriter:
        return to_bronze(records_df).writeStream


class RoutedBronze(BronzeTable):
    """A bronze table with one partition per topic, created when the topic is first seen."""

    schema = extend_schema(BRONZE_SCHEMA, **{ROUTE_COL: STRING})

    def read_topic(self, topic: str) -> DataFrame:
        """Read one topic's messages, scanning only its partition."""
        return filter_by_topics(self.read(), [topic]).drop(ROUTE_COL)

    def _writer(self, records_df: DataFrame) -> DataStreamWriter:
        routed_df = to_bronze(records_df).withColumn(
            ROUTE_COL, topic_to_route(F.col("topic"))
        )
        return routed_df.writeStream.partitionBy(ROUTE_COL)


class ReplayDeduplicator(StreamJob):
    """Deduplicates broker messages, no matter how late they are redelivered.

    A redelivered message keeps its original broker timestamp, so each batch is checked only
    against stored messages from the same few minutes.
    """

    columns = BROKER_RECORD_SCHEMA.names

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.output = EventTable(spark, path, MESSAGE_SCHEMA, "kafka_timestamp")

    def apply(self, batch: DataFrame) -> None:
        with read_once(to_messages(batch)) as messages_df:
            self.output.append_new_from(messages_df, MESSAGE_KEY)
