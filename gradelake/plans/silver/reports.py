"""Reports on the results of a silver job, computed from its stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelake.operators.frames import union_all
from gradelake.operators.joins import join_lookup
from gradelake.operators.merge import DELETED_COL, commit_time_ms, compute_merge_metrics
from gradelake.operators.quality import TableReader
from gradelake.operators.topics import filter_by_tables
from gradelake.schemas import MESSAGE_KEY
from gradelake.streaming.silver import BROKEN_RULE, SilverJob, SilverTable


def summarize_net_changes(job: SilverJob, read_snapshot: TableReader) -> DataFrame:
    """Return the snapshot, inserted, updated, deleted and final row counts for each table."""

    def summarize_table(table: SilverTable) -> DataFrame:
        name, stored = table.source.name, table.stored
        metrics_df = compute_merge_metrics(
            read_snapshot(name), stored.versions_since_seed(), stored.keys
        )
        rows_after = stored.read().agg(F.count("*")).scalar().alias("rows_after")
        return metrics_df.select(F.lit(name).alias("table_name"), "*", rows_after)

    return union_all(map(summarize_table, job.tables))


def get_rule_rejections(job: SilverJob) -> DataFrame:
    """Return messages quarantined for rule violations, with the current silver state of each id."""
    rejected_df = job.quarantine.read().filter(F.col("reason") == BROKEN_RULE)

    def get_table_rejections(table: SilverTable) -> DataFrame:
        table_rejected_df = filter_by_tables(rejected_df, table.source)
        latest_df = table.stored.versions(table_rejected_df.select("id")).select(
            "id", DELETED_COL, commit_time_ms().alias("deciding_ts_ms")
        )
        return join_lookup(
            table_rejected_df, latest_df, ["id"], "left", spread_by=MESSAGE_KEY
        )

    state_exprs = [f"{DELETED_COL} IS FALSE AS in_silver", "deciding_ts_ms"]
    report_df = union_all(map(get_table_rejections, job.tables))
    return report_df.selectExpr(
        *MESSAGE_KEY, "value", "id", "broken_rules", *state_exprs
    )
