"""The medallion pipeline as a single job: broker to bronze, bronze to silver, silver to gold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.operators.merge import LOG_NUMBER_COL
from gradelake.plans.dashboard.attempts import outcomes_by_status
from gradelake.plans.gold.definitions import DIM_STATUS, FACT_ATTEMPT
from gradelake.plans.gold.refresh import refresh_star
from gradelake.schemas import ATTEMPTS, SESSIONS, STATUSES
from gradelake.session import run_concurrently
from gradelake.sinks.catalog import Database
from gradelake.sources.tables import Tables
from gradelake.streaming.bronze import BronzeTable
from gradelake.streaming.silver import SilverJob, SilverTable


@dataclass(frozen=True)
class Lakehouse:
    """Storage locations of the lakehouse layers. Each streaming layer has its own checkpoint."""

    bronze: str
    silver: str
    gold: Database
    checkpoints: str

    def refresh(
        self, records: DataFrame, snapshot: Tables, archive: DataFrame | None = None
    ) -> DataFrame:
        """Process new broker ``records`` through all layers and report attempts by status.

        Silver is seeded from ``snapshot`` on the first run. ``archive`` is a stream of bronze rows
        ingested elsewhere since that snapshot; it is read in place, not copied, and has lower
        precedence on an exact tie in log order. Every layer is resumable or idempotent, so the job
        is safe to rerun after an interruption.
        """
        spark = snapshot.spark
        bronze_table = BronzeTable(spark, self.bronze)
        status_table, *cdc_tables = (
            SilverTable.under(spark, spec, self.silver)
            for spec in (STATUSES, ATTEMPTS, SESSIONS)
        )
        silver_job = SilverJob(cdc_tables)
        run_concurrently(
            spark,
            [
                lambda: bronze_table.catch_up(records, f"{self.checkpoints}/bronze"),
                lambda: silver_job.seed(snapshot.read),
                lambda: status_table.seed(snapshot.statuses),
            ],
        )
        change_log = bronze_table.stream().withColumn(LOG_NUMBER_COL, F.lit(1))
        if archive is not None:
            change_log = change_log.unionByName(
                archive.withColumn(LOG_NUMBER_COL, F.lit(0))
            )
        silver_job.catch_up(change_log, f"{self.checkpoints}/silver")
        gold_tables = refresh_star(
            Tables(spark, self.silver), self.gold, [FACT_ATTEMPT, DIM_STATUS]
        )
        return outcomes_by_status(
            gold_tables[FACT_ATTEMPT.name], gold_tables[DIM_STATUS.name]
        )
