"""Test SCD Type 2 history across multiple runs. Names and email addresses are synthetic."""

from __future__ import annotations

import pytest

from gradelake.operators.history import find_integrity_violations
from gradelake.schemas import STUDENT_DIRECTORY, TEACHER_HISTORY, TEACHERS, Dimension
from gradelake.streaming.history import HistoryJob, HistoryTable
from tests.builders import FileStreamSource, at, bronze, change, rows, silver

VERSION_COLUMNS = ("start_date", "end_date", "teacher_name", "is_current")


def teacher(op, hour, name=None, ts_ms=1, **fields):
    return change(
        TEACHERS, op, ts_ms, at(hours=hour), id=1, teacher_name=name, **fields
    )


def make_stored_version(hour, name, **overrides):
    version = {"teacher_id": 1, "start_date": at(hours=hour), "is_current": True}
    return {**version, "teacher_name": name, **overrides}


@pytest.fixture
def table(spark, tmp_path):
    return HistoryTable(spark, TEACHER_HISTORY, str(tmp_path))


def test_hourly_runs_close_and_open_versions_with_stable_surrogate_ids(
    spark, tmp_path, table
):
    source = FileStreamSource(spark, tmp_path / "feed")
    ids_by_run = []
    for batch in (
        [teacher("c", 0.5, "superseded", ts_ms=9), teacher("u", 1, "x")],
        [teacher("u", 2, "x", updated_at=at())],
        [teacher("u", 3, None, email="x")],
        [teacher("d", 4)],
    ):
        stream = source.add(*batch).stream(file_by_file=False)
        history_df = HistoryJob(table).catch_up(stream, f"{tmp_path}/checkpoint")
        ids_by_run.append(rows(history_df, "start_date", "surrogate_id"))

    assert rows(history_df, *VERSION_COLUMNS) == [
        (at(hours=1), at(hours=3), "x", False),
        (at(hours=3), at(hours=4), None, False),
    ]
    assert (
        ids_by_run[0] == ids_by_run[1] == ids_by_run[2][:1]
        and ids_by_run[2] == ids_by_run[3]
    )
    assert len({surrogate_id for _, surrogate_id in ids_by_run[3]}) == 2
    assert find_integrity_violations(history_df, "teacher_id").isEmpty()


def test_backfill_matches_sequential_hourly_runs(spark, tmp_path, table):
    hourly_batches = [
        [teacher("u", 1, "a")],
        [teacher("u", 2.1, "passing"), teacher("u", 2.9, "b")],
        [teacher("u", 3, "a")],
        [teacher("d", 4)],
        [teacher("c", 5, "a")],
    ]
    sequential_table = HistoryTable(spark, TEACHER_HISTORY, f"{tmp_path}/one_by_one")
    for target in (table, sequential_table):
        target.seed(
            silver(
                spark,
                TEACHER_HISTORY,
                make_stored_version(-2, "a"),
                make_stored_version(-1, "z"),
            )
        )
    for batch in hourly_batches:
        HistoryJob(sequential_table).apply(bronze(spark, *batch))
    HistoryJob(table, hourly=True).apply(bronze(spark, *sum(hourly_batches, [])))

    assert rows(table.read(), *VERSION_COLUMNS) == rows(
        sequential_table.read(), *VERSION_COLUMNS
    )
    assert rows(table.read(), *VERSION_COLUMNS) == [
        (at(hours=-2), at(hours=2.9), "a", False),
        (at(hours=-1), at(hours=1), "z", False),
        (at(hours=2.9), at(hours=3), "b", False),
        (at(hours=3), at(hours=4), "a", False),
        (at(hours=5), None, "a", True),
    ]


def test_replayed_backfill_does_not_reopen_deleted_entity(spark, table):
    table.seed(silver(spark, TEACHER_HISTORY, make_stored_version(0, "a")))
    bronze_df = bronze(spark, teacher("u", 1, "a"), teacher("d", 2))
    for _ in range(2):
        HistoryJob(table, hourly=True).apply(bronze_df)
        assert rows(table.read(), *VERSION_COLUMNS) == [(at(), at(hours=2), "a", False)]


@pytest.mark.parametrize("name", ["teacher_id", "start_date", "is_current"])
def test_rejects_null_in_required_column(spark, table, name):
    with pytest.raises(Exception, match=f"{name} must not be null"):
        table.seed(
            silver(spark, TEACHER_HISTORY, make_stored_version(0, "a", **{name: None}))
        )
    assert not table.exists()


def test_rejects_stream_that_splits_a_run_into_micro_batches(spark, tmp_path, table):
    stream = (
        FileStreamSource(spark, tmp_path / "feed")
        .add(teacher("c", 1))
        .stream(file_by_file=True)
    )
    with pytest.raises(ValueError, match="(?i)maxBytesPerTrigger"):
        HistoryJob(table).catch_up(stream, f"{tmp_path}/checkpoint")


def test_table_without_id_tracks_history_by_natural_key(spark, tmp_path):
    dimension = Dimension("directory", STUDENT_DIRECTORY, "email", ("student_name",))
    job = HistoryJob(HistoryTable(spark, dimension, str(tmp_path)), hourly=True)
    cdc_records = [
        change(
            STUDENT_DIRECTORY,
            "u",
            1,
            at(hours=hour),
            email=email,
            student_name=str(hour),
        )
        for hour, email in enumerate(["a", "a", None])
    ]
    job.apply(bronze(spark, *cdc_records))
    actual = rows(job.output.read(), "email", "student_name", "is_current")
    assert actual == [("a", "0", False), ("a", "1", True)]
