"""Query that runs the lakehouse pipeline end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradelake.plans.lakehouse.layers import Lakehouse
from gradelake.scratch import create_scratch_folder
from gradelake.sinks.catalog import Database
from gradelake.sources.tables import Tables


def lakehouse_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Process broker messages through bronze, silver and gold, and report attempts by outcome."""
    tables = Tables(spark, folder)
    work_dir = create_scratch_folder(spark, "lakehouse")
    lakehouse = Lakehouse(
        f"{work_dir}/bronze",
        f"{work_dir}/silver",
        Database.scratch(spark),
        f"{work_dir}/checkpoints",
    )
    return lakehouse.refresh(
        tables.stream("topic_records"), tables, tables.stream("bronze_changes")
    )
