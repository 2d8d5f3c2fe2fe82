"""Refresh job that builds and writes every dashboard report from the stored gold tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gradelake.files import StoragePath
from gradelake.plans.dashboard import attempts, journeys, questions, sessions
from gradelake.plans.gold.definitions import (
    DIM_QUESTION,
    DIM_SESSION_CONTEXT,
    DIM_STATUS,
    DIM_TEST,
    FACT_ANSWER,
    FACT_ATTEMPT,
)
from gradelake.scratch import scratch_scope
from gradelake.session import run_concurrently
from gradelake.sinks.catalog import TableDefinition

GOLD_INPUTS = (
    FACT_ANSWER,
    FACT_ATTEMPT,
    DIM_SESSION_CONTEXT,
    DIM_QUESTION,
    DIM_TEST,
    DIM_STATUS,
)

# Report name -> (report function, gold input tables), with the most expensive reports first.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[TableDefinition]]] = {
    "question_timeline": (journeys.timeline, [FACT_ANSWER, DIM_QUESTION, FACT_ATTEMPT]),
    "question_funnel": (
        journeys.question_funnel,
        [FACT_ANSWER, DIM_QUESTION, FACT_ATTEMPT],
    ),
    "session_stats": (sessions.details, [DIM_SESSION_CONTEXT, FACT_ANSWER, DIM_TEST]),
    "session_summary": (sessions.summary, [DIM_SESSION_CONTEXT]),
    "slowest_questions": (questions.slowest, [FACT_ANSWER, DIM_QUESTION]),
    "most_correct_questions": (questions.most_correct, [FACT_ANSWER, DIM_QUESTION]),
    "most_wrong_questions": (questions.most_wrong, [FACT_ANSWER, DIM_QUESTION]),
    "most_revisited_questions": (questions.most_revisited, [FACT_ANSWER, DIM_QUESTION]),
    "time_by_category_difficulty": (
        questions.time_by_category,
        [FACT_ANSWER, DIM_QUESTION],
    ),
    "submission_timeliness": (attempts.timeliness, [FACT_ATTEMPT, DIM_TEST]),
    "sessions_per_completed_test": (
        attempts.sessions_per_completion,
        [FACT_ATTEMPT, DIM_TEST],
    ),
    "failed_submission_rate": (attempts.failure_rate, [FACT_ATTEMPT, DIM_STATUS]),
    "tests_not_completed_by_reason": (
        attempts.not_completed_by_reason,
        [FACT_ATTEMPT, DIM_STATUS],
    ),
    "tests_completed": (attempts.completed, [FACT_ATTEMPT]),
    "tests_started": (attempts.started, [FACT_ATTEMPT]),
}


def refresh_dashboard(
    spark: SparkSession, gold: str, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite ``<output_dir>/<report>`` for every report and read the results back by name."""
    tables = {table.name: _read_gold_table(spark, gold, table) for table in GOLD_INPUTS}

    def write_report(name: str) -> tuple[str, DataFrame]:
        build_report, inputs = REPORTS[name]
        with scratch_scope():
            df = build_report(*[tables[table.name] for table in inputs])
            df.write.parquet(f"{output_dir}/{name}", mode="overwrite")
        return name, spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    return dict(
        run_concurrently(spark, [partial(write_report, name) for name in REPORTS])
    )


def build_report_from_gold(
    spark: SparkSession, gold: str, name: str, **filters: int
) -> DataFrame:
    """Build one report from gold. The funnel accepts ``test_id``, the timeline ``submission_id``.

    On clustered fact tables, a filtered report skips files that cannot contain its exam or attempt.
    """
    build_report, inputs = REPORTS[name]
    return build_report(
        *[_read_gold_table(spark, gold, table) for table in inputs], **filters
    )


def _read_gold_table(
    spark: SparkSession, gold: str, table: TableDefinition
) -> DataFrame:
    path = f"{gold}/{table.name}"
    if not StoragePath(spark, path).is_complete():
        raise FileNotFoundError(f"{path} is missing, or its refresh has not finished.")
    return spark.read.schema(table.schema).parquet(path)
