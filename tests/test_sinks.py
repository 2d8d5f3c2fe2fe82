"""Test sink table contents after merges, replays, failures and overwrites."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gradelake import scratch
from gradelake.files import ManagedDirectory
from gradelake.schemas import DATE, LONG, STRING, TIMESTAMP, struct_of
from gradelake.sinks.catalog import ConstraintError, Database, TableDefinition, column
from gradelake.sinks.events import EventTable
from gradelake.sinks.keyed import COMPACTION_THRESHOLD, KeyedTable
from gradelake.sinks.partitioned import PartitionMerge
from gradelake.sinks.segments import SegmentedTable
from gradelake.sinks.transactional import TransactionalTable, build_merge_statement
from tests.builders import make_arrow_table, at, make_df, rows

EVENT_SCHEMA = struct_of(id=LONG, time=TIMESTAMP)
NOTES = TableDefinition(
    "notes",
    "A teacher's notes",
    key="id",
    partitioned=True,
    columns=(
        column("id", LONG, "The note", required=True),
        column("text", STRING, "What it says"),
        column("day", DATE, "When it was written"),
    ),
)
NOTE_VERSION_SCHEMA = "id long, text string, day date, _deleted boolean"
MON, TUE, WED, THU = (date(2025, 3, day) for day in (3, 4, 5, 6))


def inject_failure(df):
    return df.filter(F.raise_error("lost executor").isNull())


def versions(spark, *records):
    ranked_rows = [(key, text, [rank], text is None) for key, text, rank in records]
    return make_df(
        spark, "id long, text string, _rank array<long>, _deleted boolean", ranked_rows
    )


def list_data_files(folder):
    return sorted(Path(str(folder).removeprefix("file:")).rglob("*.parquet"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost executor"):
        table.replace(inject_failure(spark.range(5)))
    reopened = SegmentedTable(spark, str(tmp_path))
    assert rows(reopened.read()) == [(0,), (1,)]
    assert rows(reopened.replace(reopened.read().selectExpr("id + 1 AS id"))) == [
        (1,),
        (2,),
    ]
    assert len(reopened.leftovers()) == 2


def test_cleanup_removes_only_superseded_segments_from_current_run(spark, tmp_path):
    SegmentedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SegmentedTable(spark, str(tmp_path), retention_seconds=0)
    for row_count in (2, 3, 4):
        table.replace(spark.range(row_count))
    segment_names = sorted(path.name for path in tmp_path.iterdir())
    assert segment_names == ["00000001-00000001", "00000001-00000004"]
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_out_of_order_merges_keep_highest_rank_across_compactions(
    spark, tmp_path, either_size
):
    rng = Random(1)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.seed(
        make_df(spark, "id long, text string", [(key, "seed") for key in range(30)])
    )
    latest_by_key = {key: (-1, "seed") for key in range(30)}
    ranks = iter(rng.sample(range(1000), 1000))
    for _ in range(COMPACTION_THRESHOLD + 2):
        batch = [
            (rng.randrange(40), text, next(ranks)) for text in [None, "a", "b"] * 3
        ]
        KeyedTable(spark, str(tmp_path), ["id"]).merge(versions(spark, *batch, *batch))
        for key, text, rank in batch:
            latest_by_key[key] = max(latest_by_key.get(key, (-1,)), (rank, text))
    expected = sorted((key, text) for key, (_, text) in latest_by_key.items() if text)

    assert 1 < len(table.segments()) < COMPACTION_THRESHOLD
    assert rows(table.read()) == expected
    assert rows(table.read(spark.range(10))) == [row for row in expected if row[0] < 10]
    table.compact()
    late_records = [
        (key, "late", -5) for key, (rank, _) in latest_by_key.items() if rank >= 0
    ]
    table.merge(versions(spark, *late_records))
    assert len(table.segments()) == 2
    assert rows(table.read()) == expected


def test_small_batch_does_not_rewrite_or_shuffle_large_base_segment(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    table = KeyedTable(session, str(tmp_path), ["id"])
    table.seed(session.range(20_000).selectExpr("id", "sha1(string(id)) AS text"))
    base_segment = table.segments()[0]
    for rank in range(COMPACTION_THRESHOLD + 1):
        table.merge(
            versions(session, (rank, None, rank), (19_999, f"edit {rank}", rank))
        )

    assert table.segments()[0] == base_segment and len(table.segments()) == 3
    assert table.read().count() == 20_000 - COMPACTION_THRESHOLD - 1
    assert rows(table.read().filter("id = 19999")) == [
        (19_999, f"edit {COMPACTION_THRESHOLD}")
    ]
    assert (
        "SortMergeJoin"
        not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_merge_rejects_column_type_change(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.merge(versions(spark, (1, "7", 1)))
    with pytest.raises(TypeError, match="text is stored as string"):
        table.merge(versions(spark, (1, "8", 2)).withColumn("text", F.lit(8)))


def test_merge_statement_updates_only_when_source_rank_is_higher(spark):
    connection = duckdb.connect()
    target = versions(spark, (1, "a", 5), (2, "b", 5), (3, None, 5)).toArrow()
    source = versions(
        spark, (1, None, 6), (2, "tie", 5), (3, "late", 4), (4, "d", 1)
    ).toArrow()
    connection.from_arrow(target).create("notes")
    connection.from_arrow(source).create("batch")
    statement = build_merge_statement("notes", "batch", ["id"], target.column_names)
    connection.execute(statement.replace("`", '"'))
    active_rows = connection.sql(
        "SELECT id, text FROM notes WHERE NOT _deleted ORDER BY id"
    )
    assert active_rows.fetchall() == [(2, "b"), (4, "d")]


def test_transactional_table_on_parquet_fails_only_at_merge_into(spark):
    table = TransactionalTable(
        spark, f"{Database.scratch(spark).name}.notes", ["id"], "parquet"
    )
    table.seed(spark.range(1))
    with pytest.raises(Exception, match="does not support MERGE INTO"):
        table.merge(versions(spark, (0, "a", 1)))
    assert rows(table.read(), "id", "text") == [(0, None)]


def test_events_are_deduplicated_on_append_and_read_by_time_bucket(spark, tmp_path):
    table = EventTable(spark, str(tmp_path / "events"), EVENT_SCHEMA, "time")
    events = [
        (1, at(-1)),
        (2, at(0)),
        (3, at(299.9)),
        (4, at(300)),
        (5, at(days=-30_000)),
    ]
    table.append_new(make_df(spark, EVENT_SCHEMA, events[:4] * 2), ["id"])
    table.append_new(make_df(spark, EVENT_SCHEMA, events), ["id"])
    assert rows(table.read()) == events
    bucket_df = table.around(
        make_df(spark, EVENT_SCHEMA, [(9, at(5)), (9, at(days=9))])
    )
    assert rows(bucket_df, "id") == [(2,), (3,)]
    assert all("2025-03-06" in path for path in bucket_df.inputFiles())


@pytest.mark.parametrize("small_up_to", ["-1", "16k"])
def test_large_event_batch_is_deduplicated(
    spark, tmp_path, nothing_is_small, small_up_to
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small_up_to)
    table = EventTable(spark, str(tmp_path / "events"), EVENT_SCHEMA, "time")
    events = [(None, at()), *[(key, at(key)) for key in range(2000)]]
    table.append(make_df(spark, EVENT_SCHEMA, events[5:15]))
    batch_df = make_df(spark, "id int, time timestamp", events + events[:10])
    table.append_new_from(batch_df, ["id"])
    assert rows(table.read()) == events


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, tmp_path):
    orphaned_dir = (
        tmp_path / "_temporary/0/task_202503060000_0001_m_000000/event_date=2025-03-06"
    )
    orphaned_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(EVENT_SCHEMA, [(1, at())]), orphaned_dir / "part-0.parquet"
    )
    table = EventTable(spark, str(tmp_path), EVENT_SCHEMA, "time")
    table.append_new(make_df(spark, EVENT_SCHEMA, [(1, at())]), ["id"])
    assert rows(table.read()) == [(1, at())]


@pytest.fixture
def notes(spark):
    table = Database.scratch(spark).table(NOTES)
    seed_rows = [
        (1, "a", MON),
        (2, "b", TUE),
        (3, "c", TUE),
        (4, "d", WED),
        (5, "e", None),
    ]
    table.replace(make_df(spark, NOTES.schema.toNullable(), seed_rows))
    return table


def test_overwrite_replaces_all_rows_and_preserves_table_metadata(spark, notes):
    spark.sql(f"ALTER TABLE {notes.name} SET TBLPROPERTIES (team 'exams')")
    notes.replace(make_df(spark, "day date, text string, id int", [(THU, "z", 9)]))
    assert rows(spark.table(notes.name)) == rows(notes.read()) == [(9, "z", THU)]
    assert ("team", "exams") in rows(spark.sql(f"SHOW TBLPROPERTIES {notes.name}"))
    assert spark.catalog.getTable(notes.name).description == NOTES.comment
    column_metadata = [
        (c.name, c.dataType, c.description)
        for c in spark.catalog.listColumns(notes.name)
    ]
    assert column_metadata[0] == ("id", "bigint", "The note")


def test_changed_definition_replaces_catalog_entry(spark, notes):
    notes.definition = replace(NOTES, columns=NOTES.columns[:1], partitioned=False)
    notes.replace(spark.range(1))
    assert rows(spark.table(notes.name)) == [(0,)]


def test_overwrite_rejects_null_key_and_preserves_existing_rows(spark, notes):
    null_key_df = make_df(spark, "id long, text string, day date", [(None, "z", THU)])
    for table in (notes, Database.scratch(spark).table(NOTES)):
        with pytest.raises(Exception, match="id must not be null"):
            table.replace(null_key_df)
    assert notes.read().count() == 5


def test_duplicate_key_fails_key_check(spark, notes):
    NOTES.check_key(notes.read())
    with pytest.raises(ConstraintError, match="2 rows with the id 1"):
        NOTES.check_key(make_df(spark, NOTES.schema, [(1, "a", MON), (1, "b", TUE)]))


def test_managed_table_with_same_name_is_not_dropped(spark):
    database = Database.scratch(spark)
    spark.range(3).write.saveAsTable(f"{database.name}.taken")
    with pytest.raises(ValueError, match="not external"):
        database.table(replace(NOTES, name="taken")).replace(
            make_df(spark, NOTES.schema, [])
        )
    assert spark.table(f"{database.name}.taken").count() == 3


def test_merge_rewrites_only_affected_partitions(spark, notes):
    changes_df = make_df(
        spark,
        NOTE_VERSION_SCHEMA,
        [
            (2, "moved", THU, False),
            (4, None, None, True),
            (5, None, MON, True),
            (8, "", MON, True),
        ],
    )
    monday_files = list_data_files(f"{notes.location}/day={MON}")
    expected = [(1, "a", MON), (2, "moved", THU), (3, "c", TUE)]

    assert set(PartitionMerge(notes).apply(changes_df)) == {
        str(TUE),
        str(WED),
        str(THU),
        None,
    }
    assert rows(notes.read()) == rows(spark.table(notes.name)) == expected
    assert PartitionMerge(notes).apply(changes_df) == [str(THU)]
    assert rows(notes.read()) == rows(spark.table(notes.name)) == expected
    assert (
        monday_files and list_data_files(f"{notes.location}/day={MON}") == monday_files
    )


def test_large_merge_shuffles_only_changed_rows(
    spark, notes, nothing_is_small, monkeypatch
):
    notes.replace(
        make_df(spark, NOTES.schema, [(key, "old", MON) for key in range(5000)])
    )
    shuffled_counts = []
    original_laid_out = notes.laid_out
    monkeypatch.setattr(
        notes,
        "laid_out",
        lambda df: shuffled_counts.append(df.count()) or original_laid_out(df),
    )
    changes = [
        (0, "moved", TUE, False),
        (2500, None, None, True),
        (4999, "new", MON, False),
    ]
    PartitionMerge(notes).apply(make_df(spark, NOTE_VERSION_SCHEMA, changes))
    unchanged_rows = [(key, "old", MON) for key in range(1, 4999) if key != 2500]
    assert rows(notes.read()) == [
        (0, "moved", TUE),
        *unchanged_rows,
        (4999, "new", MON),
    ]
    assert shuffled_counts == [2]


def test_merges_leave_one_staging_directory_and_skip_table_repair(
    spark, notes, monkeypatch
):
    monkeypatch.delattr(type(notes), "declare")
    merge = PartitionMerge(notes)
    for key, day in enumerate([THU, None, date(2025, 3, 9)], start=6):
        merge.apply(make_df(spark, NOTE_VERSION_SCHEMA, [(key, "new", day, False)]))
    assert rows(spark.table(notes.name), "id") == [(key,) for key in range(1, 9)]
    assert (
        len({path.parent for path in list_data_files(f"{notes.location}/_pending")})
        == 1
    )


def test_merge_recovers_from_crash_during_partition_swap(spark, notes, monkeypatch):
    def delete_partition_and_fail(*_):
        for path in list_data_files(f"{notes.location}/day={TUE}"):
            path.unlink()
        raise RuntimeError("killed")

    changes_df = make_df(spark, NOTE_VERSION_SCHEMA, [(2, "B", TUE, False)])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="killed"):
        patch.setattr(PartitionMerge, "_swap_in", delete_partition_and_fail)
        PartitionMerge(notes).apply(changes_df)
    PartitionMerge(notes).apply(changes_df)
    assert rows(spark.table(notes.name), "id", "text") == list(
        enumerate("aBcde", start=1)
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        path = Path(
            scratch.materialize(unscoped_df).inputFiles()[0].removeprefix("file://")
        )
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists() and unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
