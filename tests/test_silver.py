"""Test how CDC events are merged into current-state silver tables. All messages are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from gradelake.operators.evolution import (
    MAX_NEW_COLUMNS,
    UNDECLARED_FIELDS_COL,
    undeclared_fields,
)
from gradelake.operators.topics import TOPIC_PREFIX_CONF
from gradelake.plans.lakehouse.queries import lakehouse_end_to_end
from gradelake.plans.silver.reports import summarize_net_changes, get_rule_rejections
from gradelake.schemas import (
    ANSWERS,
    ATTEMPTS,
    EXAMS,
    PROCESSED_AT,
    STRING,
    SourceTable,
)
from gradelake.sinks.quarantine import Quarantine
from gradelake.streaming.silver import SilverJob, SilverTable, SoftDeleteTable
from gradelake.streaming.triage import Triage
from tests.builders import (
    FileStreamSource,
    at,
    to_broker_record,
    bronze,
    change,
    make_cdc_envelope,
    message,
    rows,
    silver,
    write_tables,
)


def exam(op, ts_ms, key, name=None, **kwargs):
    return change(EXAMS, op, ts_ms, id=key, test_name=name, **kwargs)


def test_applies_latest_change_in_log_order_even_in_first_batch(spark, tmp_path):
    table = SilverTable.under(spark, EXAMS, str(tmp_path))
    changes = [
        *(exam("c", 1, 1, "created"), exam("u", 2, 1, "updated")),
        *(exam("c", 2, 2, "created again"), exam("d", 1, 2)),
        *(exam("u", 5, 3, "same time, lower offset"), exam("d", 5, 3)),
        exam("r", 1, 4, "snapshot"),
        exam("u", 1, 5, "never created"),
        exam("u", 1, 6, "higher partition") | {"offset": 0, "partition": 1},
        exam("u", 1, 6, "lower partition") | {"offset": 0},
        exam("u", 1, 7, "landed later", landed=at(1)) | {"offset": -1},
        exam("u", 1, 7, "landed first") | {"offset": -1},
    ]
    table.apply(bronze(spark, *changes))
    assert rows(table.read(), "id", "test_name") == [
        (1, "updated"),
        (2, "created again"),
        (4, "snapshot"),
        (5, "never created"),
        (6, "higher partition"),
        (7, "landed later"),
    ]


def test_late_arriving_change_does_not_restore_deleted_row(spark, tmp_path):
    table = SilverTable.under(spark, EXAMS, str(tmp_path))
    table.seed(silver(spark, EXAMS, {"id": 1}, {"id": 2, "test_name": "stored"}))
    table.apply(bronze(spark, exam("d", 9, 1)))
    table.stored.compact()
    table.apply(bronze(spark, exam("u", 5, 1, "late"), exam("u", -5, 2)))
    assert rows(table.read(), "id", "test_name") == [(2, None)]


def test_batch_replay_is_idempotent_including_processed_at(spark, tmp_path):
    table = SilverTable.under(spark, EXAMS, str(tmp_path))
    batch_df = bronze(spark, exam("c", 1, 1, "a"))
    table.seed(silver(spark, EXAMS, {"id": 2}))
    table.apply(batch_df)
    rows_before_replay = rows(table.read())
    table.seed(silver(spark, EXAMS, {"id": 3}))
    table.apply(batch_df)
    assert rows(table.read()) == rows_before_replay
    (_, inserted_ts), (_, seeded_ts) = rows(table.read(), "id", PROCESSED_AT)
    assert seeded_ts == at(days=-30) < inserted_ts


def test_delete_matches_on_full_composite_key(spark, tmp_path):
    source = ANSWERS.keyed_by("submission_id", "question_id")
    table = SilverTable.under(spark, source, str(tmp_path))
    changes = [
        change(
            ANSWERS,
            op,
            ts_ms,
            id=ts_ms,
            submission_id=submission_id,
            question_id=question_id,
        )
        for ts_ms, (op, submission_id, question_id) in enumerate(
            [
                ("c", 1, 1),
                ("c", 1, 2),
                ("c", 2, 1),
                ("d", 1, 1),
                ("d", 1, None),
                ("c", None, 1),
            ]
        )
    ]
    job = SilverJob([table], Quarantine(spark, f"{tmp_path}/quarantine"))
    job.apply(bronze(spark, *changes))
    assert rows(table.read(), "submission_id", "question_id") == [(1, 2), (2, 1)]
    assert rows(job.quarantine.read(), "id", "reason") == [
        (4, "missing_key"),
        (5, "missing_key"),
    ]


def test_soft_delete_preserves_last_known_values(spark, tmp_path):
    table = SoftDeleteTable.under(spark, EXAMS, str(tmp_path))
    table.seed(
        silver(spark, EXAMS, *[{"id": key, "test_name": "stored"} for key in (1, 2, 3)])
    )
    table.apply(bronze(spark, *[exam("d", 5, key, "before") for key in (1, 2, 3, 4)]))
    table.stored.compact()
    table.apply(bronze(spark, exam("u", 4, 2, "late"), exam("c", 6, 3, "back")))
    assert rows(table.read(), "id", "test_name", "is_deleted") == [
        (1, "stored", True),
        (2, "late", True),
        (3, "back", False),
        (4, "before", True),
    ]


def test_writer_with_old_schema_preserves_added_columns(spark, tmp_path):
    old_schema_table = SilverTable.under(spark, EXAMS, str(tmp_path))
    new_schema_table = SilverTable.under(
        spark, EXAMS.with_fields(room=STRING), str(tmp_path)
    )
    old_schema_table.seed(silver(spark, EXAMS, {"id": 1}))
    new_schema_table.apply(bronze(spark, exam("c", 1, 2), exam("c", 1, 3, room="A")))
    old_schema_table.apply(bronze(spark, exam("c", 1, 4)))
    old_schema_table.stored.compact()
    assert rows(old_schema_table.read(), "id", "room") == [
        (1, None),
        (2, None),
        (3, "A"),
        (4, None),
    ]


@pytest.mark.parametrize("batch_size", [1, 4])
def test_schema_evolution_preserves_all_fields_for_any_batch_size(
    spark, tmp_path, batch_size
):
    edge_case_fields = {
        "device-os": "a.b",
        "_v": True,
        "TEST_NAME": "x",
        "nested": {"a": [1]},
        "": None,
    }
    changes = [
        exam("c", 1, 1, seats=30, weight=1, serial=1),
        exam("c", 1, 2, weight=1.5, serial=2**70, **edge_case_fields),
        exam("c", 1, 3, seats="many"),
        exam("c", 1, 4),
    ]
    table = SilverTable.under(
        spark, EXAMS.only("test_name"), str(tmp_path), evolve=True
    )
    for start in range(0, len(changes), batch_size):
        table.apply(bronze(spark, *changes[start : start + batch_size]))

    stored_df = table.read()
    assert rows(
        stored_df, "id", "seats", "weight", "serial", "device-os", "_v", "nested"
    ) == [
        (1, "30", 1.0, "1", None, None, None),
        (2, None, 1.5, str(2**70), "a.b", True, '{"a":[1]}'),
        (3, "many", None, None, None, None, None),
        (4, None, None, None, None, None, None),
    ]
    unpromoted_fields = rows(stored_df.selectExpr(f"inline({UNDECLARED_FIELDS_COL})"))
    assert unpromoted_fields == [("", "null", None), ("TEST_NAME", "string", "x")]
    inferred_types = dict(
        rows(
            undeclared_fields(bronze(spark, *changes), [EXAMS]),
            "field_name",
            "data_type",
        )
    )
    assert set(inferred_types) == {"seats", "weight", "serial", *edge_case_fields}
    assert inferred_types["weight"] == "double"


def test_fields_over_new_column_limit_are_kept_as_undeclared(spark, tmp_path):
    table = SilverTable.under(spark, EXAMS, str(tmp_path), evolve=True)
    new_fields = {f"field{n:03d}": n for n in range(MAX_NEW_COLUMNS + 1)}
    table.apply(
        bronze(
            spark,
            exam("c", 1, 1, **new_fields),
            *[exam("c", 1, n, room="A") for n in (2, 3)],
        )
    )
    assert rows(
        table.read().selectExpr(
            "id", "room", "field098", f"{UNDECLARED_FIELDS_COL}.text"
        )
    ) == [
        (1, None, 98, ["99", "100"]),
        (2, "A", None, []),
        (3, "A", None, []),
    ]


def test_message_over_parser_size_limit_is_quarantined(spark, tmp_path):
    oversized_value = "x" * 21_000_000
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    job = SilverJob(
        [SilverTable.under(spark, EXAMS, str(tmp_path), evolve=True)], quarantine
    )
    job.apply(
        bronze(
            spark,
            exam("c", 1, 1, oversized_value),
            exam("c", 1, 2, extra=oversized_value),
            exam("c", 1, 3),
        )
    )
    assert rows(job.output.read(), "id") == [(3,)]
    assert rows(quarantine.read(), "reason") == [("malformed",), ("oversized",)]


def test_change_violating_quality_rule_does_not_modify_silver(spark, tmp_path):
    rules = {"unnamed": "test_name IS NULL", "empty": "total_questions = 0"}
    table = SilverTable.under(spark, EXAMS, str(tmp_path), rules=rules)
    table.seed(silver(spark, EXAMS, {"id": 1}, {"id": 3}))
    job = SilverJob([table], Quarantine(spark, f"{tmp_path}/quarantine"))
    invalid_changes = [
        exam("u", 9, key, total_questions=key - 1) for key in (1, 2, 3, 4)
    ]
    for _ in range(2):
        job.apply(
            bronze(
                spark,
                *invalid_changes,
                exam("c", 5, 2, "sound"),
                exam("d", 6, 3),
                message("{"),
            )
        )
    assert rows(table.read(), "id", "test_name") == [(1, None), (2, "sound")]
    assert rows(
        get_rule_rejections(job), "id", "broken_rules", "in_silver", "deciding_ts_ms"
    ) == [
        (1, ["empty", "unnamed"], True, None),
        (2, ["unnamed"], True, 5),
        (3, ["unnamed"], False, 6),
        (4, ["unnamed"], False, None),
    ]


def test_net_change_summary_counts_actual_stored_rows(spark, tmp_path):
    unseeded_job = SilverJob([SilverTable.under(spark, EXAMS, str(tmp_path))])
    unseeded_job.apply(bronze(spark, exam("c", 1, 2)))
    summary_df = summarize_net_changes(
        unseeded_job, lambda _: silver(spark, EXAMS, {"id": 1})
    )
    assert rows(summary_df, "rows_before", "inserted", "rows_after") == [(1, 1, 1)]


def test_update_can_change_natural_key(spark, tmp_path):
    row_schema = StructType.fromDDL("code string, day date, fee decimal(6, 2)")
    table = SilverTable.under(
        spark, SourceTable("fees", row_schema, ("code", "day")), str(tmp_path)
    )

    def make_change(op, ts_ms, code, old_code=None):
        after, before = (
            {"code": fee_code, "day": "2025-03-06", "fee": ts_ms / 2}
            for fee_code in (code, old_code)
        )
        return message(make_cdc_envelope(op, ts_ms, after, before), "cdc.app.fees")

    table.apply(
        bronze(
            spark,
            make_change("u", 2, "A", old_code="a"),
            make_change("u", 3, None, old_code="b"),
            make_change("d", 4, "c"),
        )
    )
    late_changes = [make_change("c", 1, code) for code in ("a", "b", "c", "")]
    table.apply(
        bronze(
            spark,
            *late_changes,
            make_change("u", 5, "", old_code=""),
            make_change("c", 6, "d", old_code="A"),
        )
    )
    assert rows(table.read(), "code", "day", "fee") == [
        (code, date(2025, 3, 6), Decimal(amount))
        for code, amount in [("", 2.5), ("A", 1), ("d", 3)]
    ]


def test_broker_record_wins_tie_with_archive_regardless_of_ingestion_time(
    spark, tmp_path
):
    archived_change, broker_change = (
        change(ATTEMPTS, "u", 1, at(days=50_000), id=1, is_completed=is_completed)
        | {"offset": 0}
        for is_completed in (False, True)
    )
    write_tables(
        tmp_path,
        {
            "bronze_changes": [archived_change],
            "topic_records": [to_broker_record(broker_change)],
        },
    )
    assert rows(lakehouse_end_to_end(spark, str(tmp_path)), "tests_completed") == [(1,)]


def test_streaming_job_merges_new_files_and_quarantines_only_its_own_topics(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "feed")
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    job = SilverJob([SilverTable.under(spark, EXAMS, str(tmp_path))], quarantine)
    query = job.start(
        source.stream(), f"{tmp_path}/checkpoint", every="100 milliseconds"
    )
    try:
        for key in (1, 2):
            unusable_messages = (
                message("{", offset=0),
                message(None),
                message("{", "another.topic"),
            )
            source.add(exam("c", 1, key), *unusable_messages)
            query.processAllAvailable()
            assert job.output.read().count() == key
    finally:
        query.stop()
    assert rows(quarantine.read(), "offset", "value", "reason") == [
        (0, "{", "malformed")
    ]


def test_topic_prefix_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TOPIC_PREFIX_CONF, "school.")
    source = FileStreamSource(session, tmp_path / "feed")
    source.add(exam("c", 1, 1), exam("c", 1, 2) | {"topic": "school.tests"})
    job = SilverJob([SilverTable.under(session, EXAMS, str(tmp_path))])
    assert rows(job.catch_up(source.stream(), f"{tmp_path}/checkpoint"), "id") == [(2,)]


def test_recovered_messages_stay_out_of_quarantine_after_replay(spark, tmp_path):
    def make_wrapped_message(ts_ms, key):
        return message(f'{{"payload":{make_cdc_envelope("u", ts_ms, {"id": key})}}}')

    triage = Triage(spark, str(tmp_path))
    bronze_df = bronze(
        spark,
        exam("c", 5, 1),
        exam("c", 5, 2),
        make_wrapped_message(4, 1),
        make_wrapped_message(6, 2),
        message(""),
    )
    triage.apply(bronze_df)
    recovered_df = triage.with_is_latest(triage.recover_wrapped())
    assert rows(recovered_df, "id", "is_latest") == [(1, False), (2, True)]

    triage.apply(bronze_df)
    assert triage.recover_wrapped().isEmpty()
    assert rows(triage.valid.read(), "id", "ts_ms") == [(1, 4), (1, 5), (2, 5), (2, 6)]
    assert rows(triage.quarantine.read(), "value") == [("",)]
