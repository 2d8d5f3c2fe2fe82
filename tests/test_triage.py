"""Test that large batches are triaged without caching. The malformed messages are synthetic."""

from __future__ import annotations

import pytest

from gradelake.schemas import EXAMS
from gradelake.sources.tables import Tables
from gradelake.streaming.triage import Triage
from tests.builders import (
    FileStreamSource,
    change,
    make_cdc_envelope,
    message,
    rows,
    write_tables,
)


@pytest.fixture
def triage(spark, tmp_path, nothing_is_small, monkeypatch):
    def fail_on_persist(*_):
        raise AssertionError("A large batch was cached.")

    monkeypatch.setattr(type(spark.range(0)), "persist", fail_on_persist)
    return Triage(spark, f"{tmp_path}/triage")


def test_large_batch_is_triaged_directly_from_source_files(spark, tmp_path, triage):
    messages = [change(EXAMS, "c", 1, id=1), message("{"), message(None)]
    tables = Tables(
        spark, write_tables(tmp_path / "given", {"bronze_changes": messages * 2})
    )
    for _ in range(2):
        triage.apply(tables.bronze)
        assert rows(triage.quarantine.read(), "value", "reason") == [("{", "malformed")]
        assert rows(triage.valid.read(), "id") == [(1,)]


def test_large_batch_shuffles_only_duplicate_messages(
    spark, tmp_path, triage, monkeypatch
):
    df_class = type(spark.range(0))
    shuffled_counts = []
    drop_duplicates = df_class.dropDuplicates
    monkeypatch.setattr(
        df_class,
        "dropDuplicates",
        lambda df, subset: shuffled_counts.append(df.count())
        or drop_duplicates(df, subset),
    )
    messages = [change(EXAMS, "c", 1, id=key) for key in range(500)]
    tables = Tables(
        spark,
        write_tables(tmp_path / "given", {"bronze_changes": messages + messages[:3]}),
    )
    triage.apply(tables.bronze)
    assert rows(triage.valid.read(), "id") == [(key,) for key in range(500)]
    assert shuffled_counts == [6]


def test_wrapped_messages_in_large_micro_batch_are_recovered_once(
    spark, tmp_path, triage
):
    wrapped_messages = [
        message(f'{{"payload": {make_cdc_envelope("u", 5, {"id": key})}}}')
        for key in (1, 2)
    ]
    source = FileStreamSource(spark, tmp_path / "feed").add(
        change(EXAMS, "u", 9, id=1), message("{"), *wrapped_messages
    )
    query = triage.start(source.stream(), f"{tmp_path}/checkpoint", every=None)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 4

    recovered_df = triage.with_is_latest(triage.recover_wrapped())
    assert rows(recovered_df, "id", "is_latest") == [(1, False), (2, True)]
    assert triage.recover_wrapped().isEmpty()
    assert rows(triage.valid.read(), "id", "ts_ms") == [(1, 5), (1, 9), (2, 5)]
    assert rows(triage.quarantine.read(), "value") == [("{",)]
