"""Topic routing and filtering of log messages by source table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.schemas import SourceTable

# A table's topic is a prefix followed by the table name. The prefix is configurable.
TOPIC_PREFIX_CONF = "spark.gradelake.topicPrefix"
DEFAULT_TOPIC_PREFIX = "cdc.app."

# The partition column of a topic-partitioned bronze table.
ROUTE_COL = "route"


def get_topic_prefix(spark: SparkSession) -> str:
    return spark.conf.get(TOPIC_PREFIX_CONF, DEFAULT_TOPIC_PREFIX)


def topic_to_route(topic: Column) -> Column:
    """Return a topic's partition value. An empty topic maps to null, as Spark would read it."""
    return F.url_encode(F.nullif(topic, F.lit("")))


def filter_by_topics(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Filter the log to the given topics, pruning partitions if it is partitioned by topic."""
    if ROUTE_COL in log.columns:
        log = log.filter(
            F.col(ROUTE_COL).isin([topic_to_route(F.lit(t)) for t in topics])
            | F.isnull(ROUTE_COL)
        )
    return log.filter(F.col("topic").isin(*topics))


def filter_by_tables(log: DataFrame, *tables: SourceTable) -> DataFrame:
    prefix = get_topic_prefix(log.sparkSession)
    return filter_by_topics(log, [prefix + table.name for table in tables])
