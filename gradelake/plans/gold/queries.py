"""Queries that rebuild gold tables and return the stored results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators.frames import row_counts, union_all
from gradelake.operators.joins import HotKeys, join_lookup
from gradelake.plans.gold import definitions as gold
from gradelake.plans.gold import incremental
from gradelake.plans.gold.refresh import refresh_star, refresh_table
from gradelake.schemas import ANSWERS, ATTEMPTS, SESSIONS, SourceTable
from gradelake.session import run_concurrently
from gradelake.sinks.catalog import Database, TableDefinition
from gradelake.sinks.partitioned import PartitionMerge
from gradelake.sources.tables import Tables


def _rebuild_table(
    spark: SparkSession, folder: str, definition: TableDefinition
) -> DataFrame:
    return refresh_table(Tables(spark, folder), Database.scratch(spark), definition)


def gold_dim_test(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the exam dimension."""
    return _rebuild_table(spark, folder, gold.DIM_TEST)


def gold_dim_student(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the student dimension, with one current row per student."""
    return _rebuild_table(spark, folder, gold.DIM_STUDENT)


def gold_dim_teacher(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the teacher dimension, with one current row per teacher."""
    return _rebuild_table(spark, folder, gold.DIM_TEACHER)


def gold_dim_question(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the question dimension, with choices, answer key, points, category and difficulty."""
    return _rebuild_table(spark, folder, gold.DIM_QUESTION)


def gold_dim_session_context(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the session dimension used by the session reports."""
    return _rebuild_table(spark, folder, gold.DIM_SESSION_CONTEXT)


def gold_dim_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the attempt status lookup table."""
    return _rebuild_table(spark, folder, gold.DIM_STATUS)


def gold_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the date dimension over the date range of the attempts."""
    return _rebuild_table(spark, folder, gold.DIM_DATE)


def gold_fact_student_test_attempt(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the attempt fact, with each attempt's opening session and duration."""
    return _rebuild_table(spark, folder, gold.FACT_ATTEMPT).drop("date_id")


def gold_fact_question_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the answer fact, with each answer's student and exam."""
    return _rebuild_table(spark, folder, gold.FACT_ANSWER).drop("date_id")


def gold_fact_session(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the session fact, with dimension keys and duration."""
    fact = _rebuild_table(spark, folder, gold.FACT_SESSION)
    return fact.select(
        "session_id", "student_id", "test_id", "date_id", "session_duration_seconds"
    )


def daily_completed_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the aggregate table of completed attempts per day."""
    return _rebuild_table(spark, folder, gold.DAILY_COMPLETED)


def gold_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all ten tables of the star schema, and count their rows."""
    return row_counts(
        refresh_star(Tables(spark, folder), Database.scratch(spark)), "table_name"
    )


def gold_lookup_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the attempt and answer facts clustered for lookups, and return each row's file."""
    facts = (gold.FACT_ATTEMPT, gold.FACT_ANSWER)
    gold_tables = refresh_star(
        Tables(spark, folder), Database.scratch(spark), facts, clustered=True
    )
    file_name = F.substring_index("_metadata.file_path", "/", -2).alias("file_name")
    return union_all(
        gold_tables[fact.name].select(
            *_row_identifier_columns(fact), "test_id", "submission_id", file_name
        )
        for fact in facts
    )


def gold_type2_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the SCD2 gold tables, and join each attempt to its student and teacher versions."""
    gold_tables = refresh_star(
        Tables(spark, folder), Database.scratch(spark), gold.SCD2_TABLES
    )
    result = fact = gold_tables[gold.FACT_VERSIONED_ATTEMPT.name]
    columns = ["submission_id", "student_id", "teacher_id"]
    dimensions = {
        "student": gold.DIM_STUDENT_VERSION,
        "teacher": gold.DIM_TEACHER_VERSION,
    }
    for role, table in dimensions.items():
        dimension_cols = [
            f"{role}_{suffix}"
            for suffix in ("surrogate_id", "valid_from", "valid_to", "name")
        ]
        versions = gold_tables[table.name].select(
            "surrogate_id", "start_date", "end_date", dimension_cols[-1]
        )
        join_keys = dimension_cols[:1]
        hot_keys = HotKeys(fact, dimension_cols[:1])
        result = join_lookup(
            result,
            versions.toDF(*dimension_cols),
            join_keys,
            "left",
            spread_by=columns[:1],
            hot=hot_keys,
        )
        columns += dimension_cols
    return result.select(*columns)


def _row_identifier_columns(fact: TableDefinition) -> list[Column]:
    return [F.lit(fact.name).alias("table_name"), F.col(fact.key).alias("row_id")]


def _prepare_incremental_refresh(
    tables: Tables, facts: list[TableDefinition], sources: list[SourceTable]
) -> tuple[list[PartitionMerge], list[incremental.SilverChange]]:
    """Build the facts from silver, and compute each source's change set from the bronze log."""
    database = Database.scratch(tables.spark)
    build_change = incremental.SilverChange.from_log
    build_tasks = [partial(refresh_table, tables, database, fact) for fact in facts]
    change_tasks = [
        partial(build_change, tables.read(source.name), tables.bronze, source)
        for source in sources
    ]
    changes = run_concurrently(tables.spark, build_tasks + change_tasks)[
        len(build_tasks) :
    ]
    return [PartitionMerge(database.table(fact)) for fact in facts], changes


def gold_attempt_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the attempt fact from bronze, and return the changed rows."""
    tables = Tables(spark, folder)
    [fact], changes = _prepare_incremental_refresh(
        tables, [gold.FACT_ATTEMPT], [ATTEMPTS, SESSIONS]
    )
    differences = incremental.update_attempt_fact(fact, *changes)
    return differences.select(
        "submission_id", "action", "session_id", "status_id", "total_score"
    )


def gold_answer_session_incremental_refresh(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Incrementally refresh the answer and session facts, and return the changed rows."""
    facts = [gold.FACT_ANSWER, gold.FACT_SESSION]
    (answer_fact, session_fact), (answers, attempts, sessions) = (
        _prepare_incremental_refresh(
            Tables(spark, folder), facts, [ANSWERS, ATTEMPTS, SESSIONS]
        )
    )
    update_tasks = [
        partial(incremental.update_answer_fact, answer_fact, answers, attempts),
        partial(incremental.update_session_fact, session_fact, sessions),
    ]
    differences = zip(facts, run_concurrently(spark, update_tasks))
    value_cols = [
        "is_correct",
        "question_submission_timestamp",
        "session_duration_seconds",
    ]
    changed_rows = union_all(
        df.select(*_row_identifier_columns(fact), "*") for fact, df in differences
    )
    return changed_rows.select(
        "table_name", "row_id", "action", "student_id", "test_id", *value_cols
    )
