"""Command line entry points: one command per job that is deployed or scheduled on its own."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradelake import schemas
from gradelake.operators.frames import row_counts
from gradelake.plans.dashboard.refresh import (
    REPORTS,
    refresh_dashboard,
    build_report_from_gold,
)
from gradelake.plans.gold import definitions as gold
from gradelake.plans.gold.incremental import FactJob
from gradelake.plans.gold.refresh import refresh_star, refresh_table
from gradelake.plans.lakehouse.layers import Lakehouse
from gradelake.plans.quality.rules import CONDITIONS_BY_TABLE
from gradelake.plans.registry import get_all_queries
from gradelake.session import build_session
from gradelake.sinks import layout
from gradelake.sinks.catalog import Database
from gradelake.sinks.quarantine import Quarantine
from gradelake.sinks.segments import SegmentedTable
from gradelake.sinks.transactional import TransactionalTable
from gradelake.sources.broker import read_broker_stream
from gradelake.sources.tables import Tables, parse_catalog_name, read_table_stream
from gradelake.streaming import panels, windows
from gradelake.streaming.alerts import ExpiryAlerts
from gradelake.streaming.bronze import (
    NO_DELAY_INTERVAL,
    BronzeTable,
    ReplayDeduplicator,
    RoutedBronze,
)
from gradelake.streaming.history import HistoryJob, HistoryTable
from gradelake.streaming.job import DEFAULT_INTERVAL, StreamJob
from gradelake.streaming.monitor import LandingLag
from gradelake.streaming.progress import AttemptProgress
from gradelake.streaming.silver import SilverJob, SilverTable, SoftDeleteTable
from gradelake.streaming.triage import Triage

CliArgs = argparse.Namespace

SOURCE_TABLES = {table.name: table for table in (*schemas.CDC_TABLES, schemas.STATUSES)}
DIMENSIONS = {dimension.source.name: dimension for dimension in schemas.DIMENSIONS}
LIVE_JOBS = {
    "active-exams": panels.ActiveExams,
    "online-totals": panels.OnlineTotals,
    "session-timeouts": panels.SessionTimeouts,
    "daily-completions": panels.DailyCompletions,
    "answer-throughput": windows.AnswerThroughput,
    "failure-spikes": windows.FailureSpikes,
    "expiry-alerts": ExpiryAlerts,
    "attempt-progress": AttemptProgress,
    "landing-lag": LandingLag,
}
_PATH_ARG_HELP = {
    "source": "kafka://host:port, or Parquet files of broker records",
    "bronze": "the bronze table",
    "silver": "the folder of the silver tables",
    "gold": "the folder of the gold tables",
    "snapshot": "a folder of <table>.parquet files that silver state starts from",
    "input": "the table to read",
    "output": "where the results go",
    "checkpoint": "where the job records its progress",
}


def land(spark: SparkSession, options: CliArgs) -> None:
    """Land broker messages in a bronze table."""
    table = (RoutedBronze if options.by_topic else BronzeTable)(
        spark, options.bronze, options.name
    )
    _run_streaming_job(table, _read_source_stream(spark, options), options)


def dedup(spark: SparkSession, options: CliArgs) -> None:
    """Store each broker message once, dropping redeliveries."""
    _run_streaming_job(
        ReplayDeduplicator(spark, options.output),
        _read_source_stream(spark, options),
        options,
    )


def silver(spark: SparkSession, options: CliArgs) -> None:
    """Keep silver tables current from bronze, and the facts too if --gold is given."""
    if (options.schema or options.key or options.rule) and len(options.table) != 1:
        raise SystemExit("--schema, --key and --rule need exactly one --table")
    if (options.validate or options.rule) and not options.quarantine:
        raise SystemExit("--validate and --rule need a --quarantine")
    tables = [
        _build_silver_table(spark, name, options)
        for name in options.table or SOURCE_TABLES
    ]
    quarantine = Quarantine(spark, options.quarantine) if options.quarantine else None
    if options.gold:
        database = Database(spark, options.database, options.gold)
        _run_bronze_streaming_job(spark, FactJob(tables, quarantine, database), options)
    else:
        _run_bronze_streaming_job(spark, SilverJob(tables, quarantine), options)


def history(spark: SparkSession, options: CliArgs) -> None:
    """Apply new bronze rows to a type 2 history."""
    table = HistoryTable(spark, _build_dimension(options), options.silver)
    _run_bronze_streaming_job(spark, HistoryJob(table, options.hourly), options)


def live(spark: SparkSession, options: CliArgs) -> None:
    """Keep a live panel, window table or alert list current from bronze."""
    _run_bronze_streaming_job(
        spark, LIVE_JOBS[options.job](spark, options.output), options
    )


def triage(spark: SparkSession, options: CliArgs) -> None:
    """Sort bronze messages into valid changes and a quarantine."""
    _run_bronze_streaming_job(spark, Triage(spark, options.output), options)


def recover(spark: SparkSession, options: CliArgs) -> None:
    """Move wrapped messages from the quarantine of a stopped triage job to its valid changes."""
    print(
        f"Recovered {Triage(spark, options.output).recover_wrapped().count()} messages."
    )


def star(spark: SparkSession, options: CliArgs) -> None:
    """Rebuild the gold star schema and its daily aggregate from silver."""
    tables = Tables(spark, options.silver)
    database = Database(spark, options.database, options.gold)
    definitions = (
        gold.STAR_SCHEMA_TABLES + gold.SCD2_TABLES
        if options.type2
        else gold.STAR_SCHEMA_TABLES
    )
    rebuilt = refresh_star(tables, database, definitions, options.cluster)
    rebuilt[gold.DAILY_COMPLETED.name] = refresh_table(
        tables, database, gold.DAILY_COMPLETED
    )
    row_counts(rebuilt, "table").show(truncate=False)


def dashboard(spark: SparkSession, options: CliArgs) -> None:
    """Store all dashboard reports, computed from gold."""
    reports = refresh_dashboard(spark, options.gold, options.output)
    row_counts(reports, "report").show(truncate=False)


def report(spark: SparkSession, options: CliArgs) -> None:
    """Print one report from gold, such as the funnel of one exam or the timeline of one attempt."""
    rows = build_report_from_gold(
        spark, options.gold, options.name, **dict(options.parameter)
    )
    rows.show(options.rows, truncate=False)


def lakehouse(spark: SparkSession, options: CliArgs) -> None:
    """Carry new broker messages through all layers once, and report attempts by status."""
    database = Database(spark, options.database, options.gold)
    layers = Lakehouse(options.bronze, options.silver, database, options.checkpoint)
    archive = (
        read_table_stream(spark, options.archive, schemas.BRONZE_SCHEMA)
        if options.archive
        else None
    )
    records = _read_source_stream(spark, options)
    layers.refresh(records, Tables(spark, options.snapshot), archive).show(
        truncate=False
    )


def compact(spark: SparkSession, options: CliArgs) -> None:
    """Copy a table of many small files into a few large ones."""
    target = SegmentedTable(spark, options.output)
    print(
        layout.compact(spark.read.parquet(options.input), target, options.rows_per_file)
    )


def leftovers(spark: SparkSession, options: CliArgs) -> None:
    """List the folders of a maintained table that are no longer part of it."""
    for folder in SegmentedTable(spark, options.input).leftovers():
        print(folder)


def query(spark: SparkSession, options: CliArgs) -> None:
    """Run one query over a folder of tables."""
    result = get_all_queries()[options.name](
        spark, options.folder, **dict(options.parameter)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(each.split("=", 1) for each in pairs)


def _read_source_stream(spark: SparkSession, options: CliArgs) -> DataFrame:
    return read_broker_stream(
        spark, options.source, options.topic, **_parse_key_value_pairs(options.kafka)
    )


def _run_streaming_job(
    job: StreamJob | BronzeTable, stream: DataFrame, options: CliArgs
) -> None:
    every = None if options.once else options.every
    job.start(stream, options.checkpoint, every).awaitTermination()


def _run_bronze_streaming_job(
    spark: SparkSession, job: StreamJob, options: CliArgs
) -> None:
    if options.snapshot:
        job.seed(Tables(spark, options.snapshot).read)
    schema = (RoutedBronze if options.by_topic else BronzeTable).schema
    _run_streaming_job(
        job,
        read_table_stream(spark, options.bronze, schema, options.batch_bytes),
        options,
    )


def _build_silver_table(
    spark: SparkSession, name: str, options: CliArgs
) -> SilverTable:
    if not options.schema and name not in SOURCE_TABLES:
        raise SystemExit(f"{name} is not a known table; describe it with --schema")
    image = (
        StructType.fromDDL(options.schema)
        if options.schema
        else SOURCE_TABLES[name].image
    )
    source = schemas.SourceTable(name, image, tuple(options.key or ["id"]))
    database = parse_catalog_name(options.silver)
    if bool(database) != bool(options.format):
        raise SystemExit("--format goes with --silver catalog:<database>")
    standard = CONDITIONS_BY_TABLE.get(name, {}) if options.validate else {}
    rules = standard | _parse_key_value_pairs(options.rule)
    if database:
        stored = TransactionalTable(
            spark, f"{database}.{name}", source.keys, options.format
        )
        return SilverTable(source, stored, options.evolve, rules)
    kind = SoftDeleteTable if options.soft_delete else SilverTable
    return kind.under(spark, source, options.silver, options.evolve, rules)


def _build_dimension(options: CliArgs) -> schemas.Dimension:
    given = {"name": options.name, "key": options.key, "tracked": tuple(options.track)}
    if options.schema:
        image = StructType.fromDDL(options.schema)
        key = options.key if options.key in image.names else "id"
        given["source"] = schemas.SourceTable(options.table, image, (key,))
    settings = {name: value for name, value in given.items() if value}
    if options.table in DIMENSIONS:
        return replace(DIMENSIONS[options.table], **settings)
    if not (options.schema and options.track):
        raise SystemExit(
            f"{options.table} is not a known table; give --schema and --track"
        )
    return schemas.Dimension(
        **{"name": f"{options.table}_history", "key": "id", **settings}
    )


def _parameter(text: str) -> tuple[str, object]:
    """``name=value``, where the value is JSON, an ISO 8601 time or plain text."""
    name, _, value = text.partition("=")
    for parse in (json.loads, datetime.fromisoformat):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gradelake")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="Spark setting=value"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def add(
        run: Callable, *locations: str, every: str | None = None
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in locations:
            command.add_argument(f"--{name}", required=True, help=_PATH_ARG_HELP[name])
        if "source" in locations:
            command.add_argument(
                "--topic", action="append", default=[], help="default: all"
            )
            command.add_argument(
                "--kafka", action="append", default=[], help="reader option=value"
            )
        if "gold" in locations or run is silver:
            command.add_argument(
                "--database", default="gold", help="catalog name for gold"
            )
        if every:
            command.add_argument(
                "--checkpoint", required=True, help=_PATH_ARG_HELP["checkpoint"]
            )
            command.add_argument(
                "--every", default=every, help=f"batch interval ({every})"
            )
            command.add_argument(
                "--once", action="store_true", help="catch up, then stop"
            )
        if every and "bronze" in locations:
            command.add_argument(
                "--by-topic", action="store_true", help="a folder per topic"
            )
        if every and "source" not in locations:
            command.add_argument("--snapshot", help=_PATH_ARG_HELP["snapshot"])
            command.set_defaults(batch_bytes=None)
            if run is not history:
                command.add_argument(
                    "--batch-bytes", type=int, help="input limit per batch"
                )
        return command

    command = add(land, "source", "bronze", every=NO_DELAY_INTERVAL)
    command.add_argument(
        "--name", help="also enter the table in the catalog under this name"
    )
    add(dedup, "source", "output", every=DEFAULT_INTERVAL)

    command = add(silver, "bronze", "silver", every=DEFAULT_INTERVAL)
    command.add_argument("--table", action="append", default=[], help="default: all")
    command.add_argument(
        "--schema", help="the row image as DDL, for a new or widened table"
    )
    command.add_argument("--key", action="append", help="key column (id)")
    command.add_argument(
        "--evolve", action="store_true", help="adopt new fields as they appear"
    )
    storage = command.add_mutually_exclusive_group()
    storage.add_argument("--soft-delete", action="store_true", help="flag deleted rows")
    storage.add_argument("--format", help="a table format that supports MERGE INTO")
    command.add_argument("--quarantine", help="where unusable messages go")
    command.add_argument(
        "--validate", action="store_true", help="apply the quality rules"
    )
    command.add_argument(
        "--rule", action="append", default=[], help="name=condition that rejects"
    )
    command.add_argument("--gold", help=_PATH_ARG_HELP["gold"])

    command = add(history, "bronze", "silver", every="1 hour")
    command.add_argument(
        "--table", required=True, help="students, teachers or another table"
    )
    command.add_argument("--name", help="name of the history table")
    command.add_argument("--schema", help="the row image as DDL")
    command.add_argument(
        "--key", help="the key field, or the name for id in the history"
    )
    command.add_argument(
        "--track", action="append", default=[], help="a column to version on"
    )
    command.add_argument(
        "--hourly", action="store_true", help="make up for missed hourly runs"
    )

    add(live, "bronze", "output", every=DEFAULT_INTERVAL).add_argument(
        "job", choices=LIVE_JOBS
    )
    add(triage, "bronze", "output", every=DEFAULT_INTERVAL)
    add(recover, "output")
    command = add(star, "silver", "gold")
    command.add_argument(
        "--type2", action="store_true", help="add versioned people and attempts"
    )
    command.add_argument(
        "--cluster", action="store_true", help="lay facts out by exam and attempt"
    )
    add(dashboard, "gold", "output")
    command = add(report, "gold")
    command.add_argument("name", choices=REPORTS)
    command.add_argument(
        "parameter", nargs="*", type=_parameter, help="such as test_id=7"
    )
    command.add_argument("--rows", type=int, default=100, help="how many rows to print")
    command = add(
        lakehouse, "source", "snapshot", "bronze", "silver", "gold", "checkpoint"
    )
    command.add_argument(
        "--archive", help="bronze rows landed elsewhere since the snapshot"
    )
    command = add(compact, "input", "output")
    command.add_argument("--rows-per-file", type=int, default=layout.ROWS_PER_FILE)
    add(leftovers, "input")

    command = add(query)
    command.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see: gradelake list"
    )
    command.add_argument("folder", help="a folder of tables")
    command.add_argument("parameter", nargs="*", type=_parameter, help="name=value")
    command.add_argument(
        "--output", help="a new folder for the result; without it, print it"
    )
    command.add_argument("--rows", type=int, default=20, help="how many rows to print")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:34}{each.__doc__}" for name, each in get_all_queries().items()
            )
        )
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        name = f"gradelake {options.command}"
        options.run(
            build_session(name, options.master, _parse_key_value_pairs(options.conf)),
            options,
        )
