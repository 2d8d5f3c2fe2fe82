"""End-to-end tests that chain CLI commands as they would run in a deployment."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gradelake import cli
from gradelake.plans.gold import model
from gradelake.plans.gold.definitions import FACT_ATTEMPT
from gradelake.plans.registry import load_sql
from gradelake.schemas import LONG, STRING, Dimension, SourceTable, struct_of
from gradelake.sinks.catalog import Database
from gradelake.sinks.keyed import KeyedTable
from gradelake.sinks.segments import SegmentedTable
from gradelake.sources.tables import Tables
from gradelake.streaming.history import HistoryTable
from tests.builders import FileStreamSource, at, change, rows
from tests.comparison import assert_matches_sql, connect_duckdb


@pytest.fixture
def given(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture
def run(spark, tmp_path, given, capsys):
    def run_command(command):
        cli.main(
            [
                arg.format(t=tmp_path, given=given).replace("+", " ")
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def parse_printed_table(text):
    lines = [
        line.strip("|").split("|") for line in text.splitlines() if line.startswith("|")
    ]
    return sorted(tuple(cell.strip() for cell in line) for line in lines[1:])


def test_builds_silver_gold_and_dashboard_from_incremental_batches(
    spark, tmp_path, given, run
):
    cdc_records = pq.read_table(given / "bronze_changes.parquet").to_pylist()
    source = FileStreamSource(spark, tmp_path / "bronze")
    source_args = "--bronze {t}/bronze --snapshot {given} --once"
    for batch_index in range(3):
        source.add(*cdc_records[batch_index::3])
        run(
            f"silver {source_args} --silver {{t}}/silver --gold {{t}}/gold --checkpoint {{t}}/c"
        )
    silver = Tables(spark, f"{tmp_path}/silver")
    assert_matches_sql(silver.attempts, "silver_submission_stream", given)
    rebuilt_df = model.fact_attempt(silver.attempts, silver.sessions)
    incremental_df = spark.table(f"gold.{FACT_ATTEMPT.name}")
    assert rows(incremental_df.drop("data_processed_at")) == rows(
        rebuilt_df.select(incremental_df.columns).drop("data_processed_at")
    )

    for table in ("students", "teachers"):
        run(
            f"history {source_args} --silver {{t}}/silver --table {table} --checkpoint {{t}}/{table}"
        )
    assert_matches_sql(silver.student_history, "scd2_student_batch", given)
    assert (
        len(parse_printed_table(run("star --silver {t}/silver --gold {t}/gold"))) == 11
    )
    assert parse_printed_table(
        run("report question_funnel test_id=30000000002 --gold {t}/gold")
    )
    first, second = (
        run("dashboard --gold {t}/gold --output {t}/reports") for _ in range(2)
    )
    assert len(parse_printed_table(first)) == 15 and parse_printed_table(
        first
    ) == parse_printed_table(second)
    started_df = spark.read.parquet(f"{tmp_path}/reports/tests_started")
    assert rows(started_df) == [(silver.attempts.count(),)]


def test_lakehouse_restart_is_idempotent(tmp_path, given, run):
    command = """lakehouse --source {given}/topic_records.parquet --snapshot {given}
        --archive {given}/bronze_changes.parquet --database layers
        --bronze {t}/bronze --silver {t}/silver --gold {t}/gold --checkpoint {t}/checkpoints"""
    report = connect_duckdb(given).sql(load_sql("lakehouse_end_to_end")).fetchall()
    expected = sorted(
        tuple("NULL" if v is None else str(v) for v in row) for row in report
    )
    assert parse_printed_table(run(command)) == expected
    # Deleting the checkpoint commits makes both streaming layers replay their completed batch.
    commits = list(tmp_path.glob("checkpoints/*/commits/*"))
    assert {commit.parts[-3] for commit in commits} == {"bronze", "silver"}
    for commit in commits:
        commit.unlink()
    assert parse_printed_table(run(command)) == expected


def test_jobs_read_bronze_partitioned_by_topic(spark, tmp_path, given, run):
    source_args = "--source {given}/topic_records.parquet --once"
    run(f"land {source_args} --bronze {{t}}/bronze --by-topic --checkpoint {{t}}/1")
    run(f"dedup {source_args} --output {{t}}/unique --checkpoint {{t}}/2")
    bronze_args = "--bronze {t}/bronze --by-topic --once"
    run(f"live online-totals {bronze_args} --output {{t}}/live --checkpoint {{t}}/3")
    run(f"triage {bronze_args} --output {{t}}/triage --checkpoint {{t}}/4")
    assert "Recovered" in run("recover --output {t}/triage")
    for _ in range(2):
        assert "files_after=1" in run(
            "compact --input {t}/bronze --output {t}/compacted"
        )
    assert (
        run("leftovers --input {t}/compacted")
        == f"{tmp_path}/compacted/00000001-00000001\n"
    )

    source_df = spark.read.parquet(f"{given}/topic_records.parquet")
    assert (
        SegmentedTable(spark, f"{tmp_path}/compacted").read().count()
        == source_df.count()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/unique").count() == source_df.distinct().count()
    )
    assert (
        SegmentedTable(spark, f"{tmp_path}/live/panel").read().first().active_sessions
        > 0
    )


def test_custom_table_can_be_defined_with_cli_options(spark, tmp_path, run):
    rooms = SourceTable("rooms", struct_of(id=LONG, site=STRING, label=STRING))
    FileStreamSource(spark, tmp_path / "bronze").add(
        change(rooms, "c", 1, id=1, site="north", label="a"),
        change(rooms, "u", 2, at(hours=1), id=1, site="south", label="a"),
    )
    common_args = """--bronze {t}/bronze --silver {t} --table rooms --once
        --schema id+bigint,site+string,label+string"""
    run(f"silver {common_args} --key id --key site --checkpoint {{t}}/1")
    run(
        f"history {common_args} --key room_id --track label --hourly --checkpoint {{t}}/2"
    )

    assert KeyedTable(spark, f"{tmp_path}/rooms", ["id", "site"]).read().count() == 2
    dimension = Dimension("rooms_history", rooms, "room_id", ("label",))
    history_df = HistoryTable(spark, dimension, str(tmp_path)).read()
    assert rows(history_df, "room_id", "site") == [(1, "north")]
    with pytest.raises(SystemExit):
        run(f"history {common_args} --track label --batch-bytes 1 --checkpoint {{t}}/3")
    with pytest.raises(SystemExit, match="not a known table"):
        run("silver --bronze {t}/bronze --silver {t} --table rooms --checkpoint {t}/3")


def test_query_reads_catalog_tables(spark, tmp_path, given, run):
    database = Database.scratch(spark).name
    source_tables = Tables(spark, given)
    source_tables.bronze.write.saveAsTable(f"{database}.bronze_changes")
    deleted_df = source_tables.attempts.withColumns(
        {"id": -F.col("id"), "_deleted": F.lit(True)}
    )
    versions_df = deleted_df.union(
        source_tables.attempts.withColumn("_deleted", F.lit(False))
    )
    versions_df.write.saveAsTable(f"{database}.student_test_submission")
    run(f"query silver_submission_stream catalog:{database} --output {{t}}/merged")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/merged"), "silver_submission_stream", given
    )


def test_query_accepts_parameters(spark, tmp_path, run):
    assert "question_funnel" in run("list")
    run("query question_funnel {given} test_id=30000000002 --output {t}/funnel")
    assert set(rows(spark.read.parquet(f"{tmp_path}/funnel"), "test_id")) == {
        (30000000002,)
    }
    report = parse_printed_table(
        run("query freshness_report {given} now=2020-01-01T00:00:00Z")
    )
    assert report and all(float(row[-1]) < 0 for row in report)
