"""Queries that write the large tables in layouts suited to partition pruning and data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.functions.times import utc_date
from gradelake.operators.merge import get_latest_versions
from gradelake.schemas import ANSWERS, DATE
from gradelake.scratch import materialize, create_scratch_folder
from gradelake.session import run_concurrently
from gradelake.sinks.catalog import Database, TableDefinition, column
from gradelake.sinks.layout import write_z_ordered
from gradelake.sinks.partitioned import PartitionMerge
from gradelake.sources.tables import Tables

ANSWERS_BY_DAY = TableDefinition(
    "answers_by_day",
    "The silver answers, with one folder per day",
    key="id",
    partitioned=True,
    columns=(
        *ANSWERS.silver_schema,
        column("answer_date", DATE, "UTC day of submitted_at"),
    ),
)


def _with_answer_date(answers: DataFrame) -> DataFrame:
    return answers.withColumn("answer_date", utc_date("submitted_at"))


def partitioned_fact_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write answers partitioned by date, then read them back and summarize each partition."""
    table = Database.scratch(spark).table(ANSWERS_BY_DAY)
    written_df = table.replace(_with_answer_date(Tables(spark, folder).answers))
    return written_df.groupBy("answer_date").agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_answer_id"),
        F.max("id").alias("max_answer_id"),
    )


def partitioned_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge answer changes into a date-partitioned copy and flag the rewritten partitions."""
    tables = Tables(spark, folder)
    target = Database.scratch(spark).table(ANSWERS_BY_DAY)
    snapshot = _with_answer_date(tables.answers)
    changes = _with_answer_date(get_latest_versions(tables.bronze, ANSWERS))
    _, latest_changes = run_concurrently(
        spark, [lambda: target.replace(snapshot), lambda: materialize(changes)]
    )
    merge = PartitionMerge(target)
    affected_partitions = merge.apply(latest_changes)
    answer_dates = snapshot.selectExpr("answer_date", "false AS is_after").union(
        target.read().selectExpr("answer_date", "true")
    )
    return answer_dates.groupBy("answer_date").agg(
        F.count_if(~F.col("is_after")).alias("rows_before"),
        F.count_if("is_after").alias("rows_after"),
        merge.is_in(affected_partitions).alias("touched"),
    )


def zorder_fact_write(
    spark: SparkSession,
    folder: str,
    zorder_cols: tuple[str, ...] = ("test_id", "student_id"),
    num_files: int = 16,
) -> DataFrame:
    """Write attempts Z-ordered by exam and student, and return each attempt's file name."""
    path = f"{create_scratch_folder(spark, 'clustered')}/attempts"
    written_df = write_z_ordered(
        Tables(spark, folder).attempts, path, zorder_cols, num_files, row_id="id"
    )
    return written_df.selectExpr(
        "id AS submission_id", "test_id", "student_id", "_metadata.file_name"
    )
