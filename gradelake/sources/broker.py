"""Streaming source for raw CDC messages."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators.topics import get_topic_prefix
from gradelake.schemas import BROKER_RECORD_SCHEMA
from gradelake.sources.tables import read_table_stream

KAFKA_SCHEME = "kafka://"


def build_kafka_options(
    source: str, topics: Sequence[str], topic_prefix: str
) -> dict[str, str]:
    """Build options to read ``kafka://host:port[,host:port]`` from the earliest offsets."""
    pattern_option = {"subscribePattern": re.escape(topic_prefix) + ".*"}
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "startingOffsets": "earliest",
        **({"subscribe": ",".join(topics)} if topics else pattern_option),
    }


def read_broker_stream(
    spark: SparkSession, source: str, topics: Sequence[str] = (), **kafka_options: str
) -> DataFrame:
    """Stream broker records from ``kafka://servers``, or from Parquet files with the same schema.

    If ``topics`` is empty, all CDC topics are read, including ones created later. Kafka requires
    Spark's connector package on the classpath; ``kafka_options`` are extra options for that
    reader, such as a rate limit or authentication.
    """
    if source.startswith(KAFKA_SCHEME):
        options = (
            build_kafka_options(source, topics, get_topic_prefix(spark)) | kafka_options
        )
        records_df = spark.readStream.format("kafka").options(**options).load()
        return records_df.select(*BROKER_RECORD_SCHEMA.names)
    records_df = read_table_stream(spark, source, BROKER_RECORD_SCHEMA)
    return records_df.filter(F.col("topic").isin(*topics)) if topics else records_df
