"""Test that a micro-batch reads only its source topics, once, and writes only changed data."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from gradelake.cli import LIVE_JOBS
from gradelake.operators import running
from gradelake.operators.topics import DEFAULT_TOPIC_PREFIX
from gradelake.plans.dashboard.queries import question_timeline
from gradelake.schemas import (
    ANSWERS,
    ATTEMPTS,
    EXAMS,
    SESSIONS,
    TEACHER_HISTORY,
    TEACHERS,
)
from gradelake.sinks.quarantine import Quarantine
from gradelake.sources.tables import Tables
from gradelake.streaming import panels
from gradelake.streaming.alerts import find_post_expiry_answers
from gradelake.streaming.bronze import RoutedBronze
from gradelake.streaming.history import HistoryJob, HistoryTable
from gradelake.streaming.silver import SilverJob, SilverTable
from tests.builders import at, bronze, change, rows, silver


def silver_job(spark, folder):
    tables = [SilverTable.under(spark, source, folder) for source in (EXAMS, SESSIONS)]
    return SilverJob(tables, Quarantine(spark, f"{folder}/quarantine"))


def history_job(spark, folder):
    return HistoryJob(HistoryTable(spark, TEACHER_HISTORY, folder))


JOBS = {**LIVE_JOBS, "silver": silver_job, "history": history_job}
SOURCES = {
    "silver": [EXAMS, SESSIONS],
    "history": [TEACHERS],
    "expiry-alerts": [ANSWERS, SESSIONS],
    **dict.fromkeys(["active-exams", "online-totals", "session-timeouts"], [SESSIONS]),
    **dict.fromkeys(["daily-completions", "failure-spikes"], [ATTEMPTS]),
    **dict.fromkeys(["answer-throughput", "attempt-progress"], [ANSWERS]),
}


def test_each_job_reads_only_its_source_topics_once(spark, data_dir, tmp_path):
    input_tables = Tables(spark, data_dir / "sf0.001")
    bronze_table = RoutedBronze(spark, f"{tmp_path}/bronze")
    bronze_df = bronze_table.catch_up(
        input_tables.stream("topic_records"), f"{tmp_path}/landing"
    )
    row_counts = Counter(
        topic.removeprefix(DEFAULT_TOPIC_PREFIX)
        for (topic,) in rows(bronze_df, "topic")
    )

    def run_and_count_input_rows(name):
        job = JOBS[name](spark, f"{tmp_path}/{name}")
        job.seed(input_tables.read)
        query = job.start(
            bronze_table.stream(), f"{tmp_path}/{name}/checkpoint", every=None
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    with ThreadPoolExecutor(5) as pool:
        actual = dict(zip(SOURCES, pool.map(run_and_count_input_rows, SOURCES)))
    assert actual == {
        name: sum(row_counts[table.name] for table in tables)
        for name, tables in SOURCES.items()
    }


@pytest.mark.parametrize(
    ("panel", "live_row"),
    [
        (panels.ActiveExams, {"is_active": True}),
        (panels.SessionTimeouts, {"is_active": True, "start_time": at(days=-30_000)}),
        (panels.DailyCompletions, {"is_completed": True}),
    ],
)
def test_panel_writes_only_changed_data(spark, tmp_path, panel, live_row):
    job = panel(spark, str(tmp_path))
    seed_rows = [{"id": n << 20, "test_id": n, **live_row} for n in range(200)]
    job.seed(lambda _: silver(spark, panel.source, *seed_rows))

    def apply_and_count_written_rows(*changes):
        existing_files = set(tmp_path.rglob("*.parquet"))
        job.apply(bronze(spark, *changes))
        return [
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("*.parquet")) - existing_files
        ]

    assert max(apply_and_count_written_rows(change(panel.source, "d", 1, id=0))) == 199
    assert set(
        apply_and_count_written_rows(change(panel.source, "d", 2, id=1 << 20))
    ) == {1}
    assert apply_and_count_written_rows(change(EXAMS, "d", 3, id=1)) == []


def test_session_with_many_expiries_avoids_join_explosion(spark):
    ids_df = spark.range(1_000_000).selectExpr("1L AS session_id", "id AS answer_id")
    answers_df = ids_df.selectExpr("*", "timestamp_seconds(-answer_id) AS submitted_at")
    sessions_df = ids_df.selectExpr(
        "session_id", "timestamp_seconds(answer_id - 1) AS expires_at"
    )
    assert rows(find_post_expiry_answers(answers_df, sessions_df), "answer_id") == [
        (0,)
    ]


def test_timeline_sort_excludes_question_text(
    spark, data_dir, nothing_is_small, monkeypatch
):
    materialized_dfs = []
    original_materialize = running.materialize
    monkeypatch.setattr(
        running,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    plan = (
        question_timeline(spark, str(data_dir / "sf0.001"))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    projected_df, boundaries_df = materialized_dfs
    assert (
        "question_text" not in projected_df.columns and "_cuts" in boundaries_df.columns
    )
    assert plan.collectLeaves().mkString().count("is_answer") == 2
