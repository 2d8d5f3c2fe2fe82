"""Full refresh of the stored gold tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from gradelake.plans.gold import definitions as gold
from gradelake.plans.gold import model
from gradelake.schemas import STUDENT_HISTORY, TEACHER_HISTORY
from gradelake.scratch import materialize, scratch_scope
from gradelake.session import run_concurrently
from gradelake.sinks.catalog import Database, TableDefinition
from gradelake.sources.tables import Tables

log = logging.getLogger(__name__)

_TABLE_BUILDERS: dict[str, Callable[[Tables], DataFrame]] = {
    gold.DIM_TEST.name: lambda s: model.dim_test(s.exams),
    gold.DIM_STUDENT.name: lambda s: model.build_current_dimension(
        s.student_history, STUDENT_HISTORY
    ),
    gold.DIM_TEACHER.name: lambda s: model.build_current_dimension(
        s.teacher_history, TEACHER_HISTORY
    ),
    gold.DIM_QUESTION.name: lambda s: model.dim_question(s.questions),
    gold.DIM_SESSION_CONTEXT.name: lambda s: model.dim_session_context(s.sessions),
    gold.DIM_STATUS.name: lambda s: model.dim_status(s.statuses),
    gold.DIM_DATE.name: lambda s: model.dim_date(s.attempts),
    gold.FACT_ATTEMPT.name: lambda s: model.fact_attempt(s.attempts, s.sessions),
    gold.FACT_ANSWER.name: lambda s: model.fact_answer(s.answers, s.attempts),
    gold.FACT_SESSION.name: lambda s: model.fact_session(s.sessions),
    gold.DAILY_COMPLETED.name: lambda s: model.count_daily_completions(s.attempts),
    gold.DIM_STUDENT_VERSION.name: lambda s: model.build_versioned_dimension(
        s.student_history, STUDENT_HISTORY
    ),
    gold.DIM_TEACHER_VERSION.name: lambda s: model.build_versioned_dimension(
        s.teacher_history, TEACHER_HISTORY
    ),
    gold.FACT_VERSIONED_ATTEMPT.name: lambda s: materialize(
        model.fact_versioned_attempt(
            s.attempts, s.exams, s.student_history, s.teacher_history
        )
    ),
}


def refresh_table(
    silver: Tables, database: Database, definition: TableDefinition
) -> DataFrame:
    """Rebuild one gold table, overwriting all existing rows, and read it back."""
    return database.table(definition).replace(_TABLE_BUILDERS[definition.name](silver))


def refresh_star(
    silver: Tables,
    database: Database,
    definitions: Sequence[TableDefinition] = gold.STAR_SCHEMA_TABLES,
    clustered: bool = False,
) -> dict[str, DataFrame]:
    """Rebuild gold tables concurrently, and return the stored results keyed by table name.

    All keys are validated before any table is written, so invalid silver data leaves gold
    unchanged. Each table is rebuilt from silver alone, so an interrupted refresh is safe to rerun.
    """

    def build_and_validate(definition: TableDefinition) -> DataFrame:
        df = _TABLE_BUILDERS[definition.name](silver)
        definition.check_key(df)
        return df

    def write_table(
        definition: TableDefinition, df: DataFrame
    ) -> tuple[str, DataFrame]:
        stored_df = database.table(definition).replace(df, clustered)
        log.info("Rebuilt %s.", definition.name)
        return definition.name, stored_df

    with scratch_scope():
        validated_dfs = run_concurrently(
            silver.spark,
            [partial(build_and_validate, definition) for definition in definitions],
        )
        write_tasks = [
            partial(write_table, *args) for args in zip(definitions, validated_dfs)
        ]
        return dict(run_concurrently(silver.spark, write_tasks))
