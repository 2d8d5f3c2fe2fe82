"""Test bronze ingestion of broker records. All records, including corrupt ones, are synthetic."""

from __future__ import annotations

import pytest

from gradelake.operators.topics import filter_by_tables
from gradelake.schemas import BROKER_RECORD_SCHEMA, EXAMS
from gradelake.sinks.catalog import Database
from gradelake.sources.broker import read_broker_stream, build_kafka_options
from gradelake.streaming.bronze import BronzeTable, RoutedBronze
from gradelake.streaming.monitor import LandingLag
from tests.builders import FileStreamSource, at, to_broker_record, message, rows


def make_record(offset, value="{}", topic="cdc.app.tests"):
    return to_broker_record(message(value, topic, offset=offset))


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed", BROKER_RECORD_SCHEMA)


def test_ingestion_is_exactly_once_when_stopped_before_checkpoint_commit(
    spark, tmp_path, feed
):
    checkpoint = tmp_path / "checkpoint"

    def ingest():
        return BronzeTable(spark, f"{tmp_path}/bronze").catch_up(
            feed.stream(), str(checkpoint)
        )

    feed.add(make_record(1), make_record(1), make_record(2, None)).add(
        make_record(3, "")
    )
    initial_rows = rows(ingest())
    for name in ("1", ".1.crc"):
        (checkpoint / "commits" / name).unlink()
    feed.add(make_record(4, "é{") | {"key": b"\xff"})
    bronze_df = ingest()

    assert rows(bronze_df.filter("offset < 4")) == initial_rows
    assert rows(bronze_df, "offset", "key", "value") == [
        (1, None, "{}"),
        (1, None, "{}"),
        (2, None, None),
        (3, None, ""),
        (4, "�", "é{"),
    ]
    assert bronze_df.filter("ingestion_timestamp > kafka_timestamp").count() == 5


def test_registered_bronze_table_is_readable_as_stream(spark, tmp_path, feed):
    table_name = f"{Database.scratch(spark).name}.changes"
    feed.add(make_record(1), make_record(2, topic="other"), make_record(3))
    subscribed_df = read_broker_stream(spark, str(feed.folder), ["cdc.app.tests"])
    BronzeTable(spark, f"{tmp_path}/bronze", table_name).catch_up(
        subscribed_df, f"{tmp_path}/checkpoint"
    )

    offsets = []
    writer = spark.readStream.table(table_name).writeStream.trigger(availableNow=True)
    query = writer.foreachBatch(
        lambda batch_df, _: offsets.extend(rows(batch_df, "offset"))
    ).start()
    query.awaitTermination()
    assert offsets == [(1,), (3,)]


def test_creates_partition_for_each_new_topic(spark, tmp_path, feed):
    table = RoutedBronze(spark, f"{tmp_path}/bronze")
    topics = ["cdc.app.tests", "CDC.app.tests", "007", "a/b=c é", ""]
    for batch_topics in (topics[:1], topics):
        feed.add(*[make_record(1, topic=topic) for topic in batch_topics])
        table.catch_up(feed.stream(), f"{tmp_path}/checkpoint")

    assert len(list((tmp_path / "bronze").glob("route=*"))) == len(topics)
    for topic in topics:
        assert rows(table.read_topic(topic), "topic") == [(topic,)] * (
            1 + (topic == topics[0])
        )
    # Corrupt another topic's files to verify that partition pruning skips them.
    for path in tmp_path.glob("bronze/route=007/*.parquet"):
        path.write_bytes(b"unreadable")
    assert len(rows(filter_by_tables(table.read(), EXAMS))) == 2


def test_landing_lag_keeps_open_windows_across_restarts(spark, tmp_path):
    def make_lagged_message(minute, lag):
        return message(
            "{}", landed=at(minutes=minute), kafka_timestamp=at(-lag, minute)
        )

    feed = FileStreamSource(spark, tmp_path / "bronze")
    for batch in (
        [make_lagged_message(14, 10)],
        [make_lagged_message(0, 30), make_lagged_message(600, 5)],
        [make_lagged_message(601, 7)],
    ):
        job = LandingLag(spark, str(tmp_path))
        windows_df = job.catch_up(feed.add(*batch).stream(), f"{tmp_path}/checkpoint")
    assert rows(windows_df.drop("topic")) == [
        (at(), 2, 20, 30),
        (at(hours=10), 2, 6, 7),
    ]


def test_kafka_subscription():
    options = build_kafka_options("kafka://a:9092,b:9092", ["x", "y"], "cdc.")
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "a:9092,b:9092",
        "x,y",
    )
    assert (
        build_kafka_options("kafka://a:9092", [], "cdc.")["subscribePattern"]
        == r"cdc\..*"
    )
