"""SCD Type 2 history tables: one row per entity and validity period ``[start_date, end_date)``.

Each version takes effect at the bronze ingestion time of its change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelake.functions.times import HOUR, period_number
from gradelake.operators.changes import LOG_ORDER, parse_table_changes
from gradelake.operators.frames import last_per_key
from gradelake.operators.joins import join_lookup
from gradelake.operators.running import (
    group_max,
    next_row,
    previous_row,
    sum_before,
    with_window_aggregates,
)
from gradelake.schemas import PROCESSED_AT, Dimension

# When this pipeline closed a version. Unlike end_date, it is never inherited from seed data.
CLOSED_AT_COL = "_closed_at"


def surrogate_id(key: str) -> Column:
    """Build a version's surrogate key, which is stable across reruns, new versions and closing."""
    return F.concat_ws("@", F.col(key), F.unix_micros("start_date"))


def get_current_versions(history_df: DataFrame, key: str) -> DataFrame:
    """Return each entity's current version, using the latest ``start_date`` if there are several."""
    return last_per_key(history_df.filter("is_current"), [key], ["start_date"])


def get_scd2_changes(
    log_df: DataFrame, dimension: Dimension, hourly: bool = False
) -> DataFrame:
    """Return the most recently ingested change for each entity.

    With ``hourly``, return one change per entity and UTC ingestion hour to simulate hourly
    runs. Each row has the dimension attributes, ``start_date`` and ``is_delete``.
    """
    attributes = [
        F.col("image")[name].alias(dimension.column_for(name))
        for name in dimension.source.image.names
    ]
    run_id = period_number("ingestion_timestamp", HOUR) if hourly else F.lit(0)
    changes_df = (
        parse_table_changes(log_df, dimension.source)
        .select(
            *attributes,
            F.col("ingestion_timestamp").alias("start_date"),
            (F.col("op") == "d").alias("is_delete"),
            run_id.alias("_run"),
            F.struct(*LOG_ORDER).alias("_position"),
        )
        .dropna(subset=dimension.key)
    )
    latest_df = last_per_key(
        changes_df, [dimension.key, "_run"], ["start_date", "_position"]
    )
    return latest_df.drop("_run", "_position")


def compute_scd2_updates(
    history_df: DataFrame, changes_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the versions closed or opened by ``changes_df``, omitting unaffected history rows.

    A change closes every current version that it deletes or differs from. It also opens a new
    version, unless it is a delete or an identical version remains current.
    """
    key = dimension.key
    tracked_values = F.struct(*dimension.tracked)
    periods_df = _collapse_consecutive_states(
        _filter_unapplied_changes(changes_df, history_df, key), dimension
    )
    current_df = history_df.filter("is_current")

    period = F.struct("_state", "start_date", "end_date").alias("_span")
    first_periods_df = periods_df.filter("_is_first").select(key, period)
    is_unchanged = F.col("_span._state") == tracked_values
    end_date = F.when(is_unchanged, F.col("_span.end_date")).otherwise(
        F.col("_span.start_date")
    )
    closed_df = (
        join_lookup(current_df, first_periods_df, [key], spread_by=["start_date"])
        .withColumns(
            {"end_date": end_date, CLOSED_AT_COL: end_date, "is_current": F.lit(False)}
        )
        .filter("end_date IS NOT NULL")
        .drop("_span")
    )

    current_states_df = current_df.select(
        key, tracked_values.alias("_state"), F.lit(True).alias("_is_first")
    )
    opened_df = (
        periods_df.filter("NOT is_delete")
        .join(current_states_df.distinct(), current_states_df.columns, "left_anti")
        .withColumns(
            {"is_current": F.isnull("end_date"), PROCESSED_AT: F.current_timestamp()}
        )
        .drop("is_delete", "_state", "_is_first")
    )
    return closed_df.unionByName(opened_df, allowMissingColumns=True)


def _filter_unapplied_changes(
    changes_df: DataFrame, history_df: DataFrame, key: str
) -> DataFrame:
    """Drop changes that are already applied or superseded in the entity's history."""
    watermarks_df = history_df.groupBy(key).agg(
        F.max("start_date").alias("_last_opened"),
        F.max(CLOSED_AT_COL).alias("_last_closed"),
    )
    return (
        changes_df.join(watermarks_df, key, "left")
        .filter("(start_date <= _last_opened OR start_date < _last_closed) IS NOT TRUE")
        .drop("_last_opened", "_last_closed")
    )


def _collapse_consecutive_states(
    changes_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Collapse consecutive changes with the same ``_state`` (null for deletes) into one period.

    Each entity has at most one change per hour, so the window needs no skew handling.
    """
    window = Window.partitionBy(dimension.key).orderBy("start_date")
    state = F.when(~F.col("is_delete"), F.struct(*dimension.tracked))
    return (
        changes_df.withColumn("_state", state)
        .withColumn("_is_first", F.row_number().over(window) == 1)
        .withColumn(
            "_repeats", F.lag("_state").over(window).eqNullSafe(F.col("_state"))
        )
        .filter("_is_first OR NOT _repeats")
        .withColumn("end_date", F.lead("start_date").over(window))
        .drop("_repeats")
    )


def preview_scd2_changes(
    history_df: DataFrame, changes_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Classify each change against the current version and list the tracked columns that differ."""
    key = dimension.key
    old_values = F.struct(*dimension.tracked).alias("_old")
    current_df = get_current_versions(
        history_df.select(key, "start_date", "is_current", old_values), key
    )
    joined_df = changes_df.join(current_df.select(key, "_old"), key, "left")
    has_current = F.col("_old").isNotNull()
    is_delete = F.col("is_delete")
    diff_exprs = [
        F.when(
            has_current & ~is_delete & ~F.col(name).eqNullSafe(F.col("_old")[name]),
            name,
        )
        for name in dimension.tracked
    ]
    changed_cols = F.array_compact(F.array(*diff_exprs))
    change_type = (
        F.when(is_delete & has_current, "deleted")
        .when(is_delete, "absent")
        .when(~has_current, "new")
        .when(F.size(changed_cols) > 0, "changed")
        .otherwise("unchanged")
    )
    return joined_df.select(
        key, change_type.alias("verdict"), changed_cols.alias("changed_columns")
    )


_INTEGRITY_CHECKS = {
    "inverted": "end_date <= start_date",
    "flag_mismatch": "is_current = (end_date IS NOT NULL)",
    "overlap": "successor IS NOT NULL AND (end_date IS NULL OR end_date > successor.start_date)",
    "gap": "end_date < successor.start_date",
    "extra_current": "is_current AND start_date < last_current_start",
}


def find_integrity_violations(history_df: DataFrame, key: str) -> DataFrame:
    """Check validity periods and current flags, returning one row per version and ``problem``."""
    versions_df = with_window_aggregates(
        history_df.select(key, "start_date", "end_date", "is_current"),
        [key],
        ["start_date"],
        successor=next_row("start_date"),
        last_current_start=group_max(F.when(F.col("is_current"), F.col("start_date"))),
    )
    violations = F.array(
        *[
            F.when(F.expr(condition), name)
            for name, condition in _INTEGRITY_CHECKS.items()
        ]
    )
    return versions_df.select(
        key, "start_date", F.explode(F.array_compact(violations)).alias("problem")
    )


def compute_validity_periods(
    changes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the periods, in commit time, during which a row's ``columns`` were unchanged.

    A delete ends a period without starting a new one. Each row's periods are numbered from 1.
    """
    values = F.struct(*[F.col("image")[name].alias(name) for name in columns])
    states_df = changes_df.select(
        "id", *LOG_ORDER, F.when(F.col("op") != "d", values).alias("state")
    )
    transitions_df = (
        with_window_aggregates(
            states_df.distinct(), ["id"], LOG_ORDER, earlier=previous_row("state")
        )
        .filter("NOT state <=> earlier.state")
        .drop("earlier")
    )
    starts_period = F.col("state").isNotNull()
    periods_df = with_window_aggregates(
        transitions_df,
        ["id"],
        LOG_ORDER,
        later=next_row("ts_ms"),
        passed=sum_before(starts_period.cast("int")),
    )
    return periods_df.filter(starts_period).selectExpr(
        "id",
        "int(passed + 1) AS period_number",
        "state.*",
        "ts_ms AS valid_from_ms",
        "later.ts_ms AS valid_to_ms",
    )
