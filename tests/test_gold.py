"""Test full and incremental refreshes of the gold tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gradelake.plans.dashboard.refresh import refresh_dashboard, build_report_from_gold
from gradelake.plans.gold import model
from gradelake.plans.gold.definitions import (
    FACT_ANSWER,
    FACT_ATTEMPT,
    FACT_SESSION,
    STAR_SCHEMA_TABLES,
)
from gradelake.plans.gold.incremental import FactJob, SilverChange, update_attempt_fact
from gradelake.plans.gold.queries import gold_type2_refresh
from gradelake.plans.gold.refresh import refresh_star
from gradelake.schemas import ANSWERS, ATTEMPTS, SESSIONS
from gradelake.sinks.catalog import ConstraintError, Database
from gradelake.sinks.partitioned import PartitionMerge
from gradelake.sources.tables import Tables
from gradelake.streaming.silver import SilverTable
from tests.builders import at, bronze, change, make_df, rows, silver, write_tables
from tests.comparison import assert_matches_sql


def test_refresh_with_key_violation_leaves_gold_unchanged(spark, tmp_path, data_dir):
    database = Database.scratch(spark)
    input_dir = data_dir / "sf0.001"
    duplicates = [{"id": 1, "start_time": at(days=-900)}] * 2
    invalid_tables = Tables(
        spark,
        write_tables(tmp_path, {ATTEMPTS.name: duplicates, "tests": [{"id": None}]}),
    )
    with pytest.raises(ConstraintError, match="2 rows with the submission_id 1"):
        refresh_star(invalid_tables, database)
    with pytest.raises(FileNotFoundError, match="refresh has not finished"):
        refresh_dashboard(spark, database.location, f"{tmp_path}/reports")

    refresh_star(Tables(spark, input_dir), database)
    with pytest.raises(ConstraintError):
        refresh_star(invalid_tables, database)
    for table in STAR_SCHEMA_TABLES:
        stored_df = spark.sql(f"SELECT * FROM {database.name}.{table.name}")
        assert all(
            ("date_id=" in path) == table.partitioned for path in stored_df.inputFiles()
        )
        assert_matches_sql(
            stored_df, f"gold_{table.name}", input_dir, other_columns=True
        )


def test_session_only_change_updates_attempt_fact(spark, either_size):
    def make_row(key, day):
        return {"id": key, "student_id": 1, "test_id": 1, "start_time": at(days=day)}

    def make_ids_df(*keys):
        return make_df(spark, "id long", [(key,) for key in keys])

    attempts = [make_row(key, day=key) for key in range(1, 7)]
    sessions = [
        make_row(10, 1),
        make_row(11, 1),
        make_row(20, 2),
        make_row(40, 4),
        make_row(50, 5),
    ]
    fact = Database.scratch(spark).table(FACT_ATTEMPT)
    before = silver(spark, ATTEMPTS, *attempts), silver(spark, SESSIONS, *sessions)
    fact.replace(model.fact_attempt(*before))
    initial_files = set(fact.read().inputFiles())

    # Session 10 is deleted, leaving its duplicate 11. Session 20 moves to another attempt,
    # and 41 is a duplicate of 40 that loses the tie-break.
    sessions = [make_row(11, 1), make_row(20, 3), *sessions[3:], make_row(41, 4)]
    after = silver(spark, ATTEMPTS, *attempts[:5], make_row(7, 7)), silver(
        spark, SESSIONS, *sessions
    )
    silver_changes = list(
        map(
            SilverChange.of,
            after,
            (make_ids_df(5, 6, 7, 99), make_ids_df(10, 20, 41)),
            before,
        )
    )
    diff_df = update_attempt_fact(PartitionMerge(fact), *silver_changes)

    assert rows(diff_df, "submission_id", "action", "session_id") == [
        (1, "update", 11),
        (2, "update", None),
        (3, "update", 20),
        (6, "delete", None),
        (7, "insert", None),
    ]
    assert rows(fact.read()) == rows(
        model.fact_attempt(*after), *FACT_ATTEMPT.schema.names
    )
    current_files = set(fact.read().inputFiles())
    unchanged_partitions = {
        Path(path).parent.name for path in current_files & initial_files
    }
    assert unchanged_partitions == {"date_id=20250310", "date_id=20250311"}
    assert update_attempt_fact(PartitionMerge(fact), *silver_changes).isEmpty()
    assert set(fact.read().inputFiles()) == current_files


def test_incremental_facts_match_full_rebuild_after_each_batch_and_restart(
    spark, tmp_path
):
    database = Database.scratch(spark)
    tables = [
        SilverTable.under(spark, source, str(tmp_path))
        for source in (ATTEMPTS, ANSWERS, SESSIONS)
    ]
    join_keys = {"student_id": 7, "test_id": 8, "start_time": at()}

    def make_answer_change(op, ts_ms, key, day):
        return change(
            ANSWERS, op, ts_ms, id=key, submission_id=1, submitted_at=at(days=day)
        )

    def apply_and_verify(job, *batch):
        job.apply(bronze(spark, *batch))
        attempts_df, answers_df, sessions_df = (table.read() for table in tables)
        for fact, rebuilt_df in (
            (FACT_ATTEMPT, model.fact_attempt(attempts_df, sessions_df)),
            (FACT_SESSION, model.fact_session(sessions_df)),
            (FACT_ANSWER, model.fact_answer(answers_df, attempts_df)),
        ):
            stored_df = spark.table(database.table(fact).name)
            assert rows(stored_df) == rows(rebuilt_df, *fact.schema.names)
        return rows(stored_df, "answer_id", "student_id", "date_id")

    job = FactJob(tables, None, database)
    login = change(SESSIONS, "c", 1, id=5, **join_keys)
    assert apply_and_verify(
        job, make_answer_change("c", 1, 1, 0), make_answer_change("c", 1, 2, 1), login
    )[0] == (1, None, 20250306)
    late_batch = change(ATTEMPTS, "c", 0, id=1, **join_keys), make_answer_change(
        "u", 2, 2, 3
    )
    assert apply_and_verify(job, *late_batch) == [(1, 7, 20250306), (2, 7, 20250309)]
    # Simulate a stop after the last batch is merged into silver but before gold is updated.
    last_batch = (
        change(ATTEMPTS, "d", 3, id=1),
        make_answer_change("u", 3, 1, 2),
        change(SESSIONS, "u", 3, id=5),
    )
    job.merge(bronze(spark, *last_batch))
    assert apply_and_verify(FactJob(tables, None, database), *last_batch) == [
        (1, None, 20250308),
        (2, None, 20250309),
    ]


def test_clustered_facts_enable_data_skipping_for_exam_and_attempt_lookups(
    spark, data_dir
):
    database = Database.scratch(spark)
    source_tables = Tables(spark, data_dir / "sf0.01")
    stored_df = refresh_star(source_tables, database, clustered=True)[FACT_ANSWER.name]
    assert_matches_sql(
        stored_df, "gold_fact_question_answer", source_tables.folder, other_columns=True
    )
    file_paths = [uri.removeprefix("file://") for uri in stored_df.inputFiles()]
    tables_by_path = {
        file_path: pq.ParquetFile(file_path).read() for file_path in file_paths
    }
    target_row = stored_df.dropna().orderBy(-stored_df.test_id % 7, "answer_id").first()
    lookup_keys = {"question_funnel": "test_id", "question_timeline": "submission_id"}

    def run_reports():
        return [
            rows(
                build_report_from_gold(
                    spark, database.location, name, **{key: target_row[key]}
                )
            )
            for name, key in lookup_keys.items()
        ]

    def may_contain_target(table, key):
        values = table[key].drop_null().to_pylist()
        return values and min(values) <= target_row[key] <= max(values)

    # Zero out the pages of files that should be skipped, so reading more than the footer fails.
    expected, corrupted_row_count = run_reports(), 0
    for file_path, table in tables_by_path.items():
        if not any(may_contain_target(table, key) for key in lookup_keys.values()):
            path = Path(file_path)
            footer_size = pq.read_metadata(file_path).serialized_size + 8
            content = path.read_bytes()
            path.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
            path.with_name(f".{path.name}.crc").unlink()
            corrupted_row_count += table.num_rows
    assert (
        corrupted_row_count
        > sum(table.num_rows for table in tables_by_path.values()) / 2
    )
    assert all(expected) and run_reports() == expected


def test_attempts_join_scd2_versions_valid_at_start_time(spark, tmp_path):
    def make_version(role, start, end, name):
        validity = {"start_date": at(start), "end_date": end and at(end)}
        return {f"{role}_id": 1, f"{role}_name": name, **validity}

    tables = {
        "student_history": [
            make_version("student", 0, 10, "old"),
            make_version("student", 5, 8, "brief"),
        ],
        "teacher_history": [make_version("teacher", 8, None, "open")],
        "tests": [{"id": 1, "teacher_id": 1}],
        ATTEMPTS.name: [
            *(
                {"id": n, "student_id": 1, "test_id": 1, "start_time": at(n)}
                for n in (0, 5, 8, 10)
            ),
            {"id": 11, "student_id": 1, "test_id": 2},
        ],
    }
    result_df = gold_type2_refresh(spark, str(write_tables(tmp_path, tables)))
    assert rows(
        result_df, "submission_id", "teacher_id", "student_name", "teacher_name"
    ) == [
        (0, 1, "old", None),
        (5, 1, "brief", None),
        (8, 1, "old", "open"),
        (10, 1, None, "open"),
        (11, None, None, None),
    ]
    surrogate_ids = dict(rows(result_df, "submission_id", "student_surrogate_id"))
    assert (
        surrogate_ids[0] == surrogate_ids[8] != surrogate_ids[5]
        and surrogate_ids[10] is None
    )
