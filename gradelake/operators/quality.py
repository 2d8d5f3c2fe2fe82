"""Declarative data quality rules and foreign key checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelake.functions.columns import quoted, text_literal
from gradelake.operators.frames import union_all
from gradelake.operators.joins import join_lookup

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class TableRules:
    """Named data quality rules for one table.

    A row violates a rule in ``conditions`` when the SQL condition is true. It violates a rule
    in ``unique`` when an earlier row has the same non-null values in the rule's columns.
    """

    table: str
    conditions: Mapping[str, str] = field(default_factory=dict)
    unique: Mapping[str, Sequence[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``column`` in ``table`` to ``target_column`` in ``target``."""

    table: str
    column: str
    target: str
    target_column: str = "id"


def count_rule_violations(
    read_table: TableReader, rules: Sequence[TableRules]
) -> DataFrame:
    """Count violations per rule, evaluating all of a table's conditions in a single scan."""
    reports = []
    for table_rules in rules:
        df = read_table(table_rules.table)
        count_dfs = [
            _repeats(df, rule_name, columns)
            for rule_name, columns in table_rules.unique.items()
        ]
        if table_rules.conditions:
            count_dfs.append(_count_condition_violations(df, table_rules.conditions))
        table_name_sql = f"{text_literal(table_rules.table)} AS table_name"
        reports += [
            count_df.selectExpr("rule", table_name_sql, "checked_rows", "violations")
            for count_df in count_dfs
        ]
    return union_all(reports)


def _count_condition_violations(
    df: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    count_exprs = [
        f"count_if({condition}) AS {quoted(name)}"
        for name, condition in conditions.items()
    ]
    totals_df = df.selectExpr("count(*) AS checked_rows", *count_exprs)
    return totals_df.unpivot("checked_rows", None, "rule", "violations")


def _repeats(df: DataFrame, rule_name: str, columns: Sequence[str]) -> DataFrame:
    all_non_null = " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    groups_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    return groups_df.selectExpr(
        f"{text_literal(rule_name)} AS rule",
        "coalesce(sum(_copies), 0) AS checked_rows",
        f"coalesce(sum(_copies - 1) FILTER (WHERE {all_non_null}), 0) AS violations",
    )


def broken_rules(conditions: Mapping[str, str]) -> Column:
    """Return the names of the rules that a row violates, in the order given."""
    rule_names = [F.when(F.expr(sql), name) for name, sql in conditions.items()]
    return F.array_compact(F.array(*rule_names)).alias("broken_rules")


def find_violating_rows(
    read_table: TableReader, rules: Sequence[TableRules], key: str = "id"
) -> DataFrame:
    """Return the ``key`` and ``broken_rules`` of every row that violates a rule.

    Among duplicates, the row with the lowest key is treated as the original.
    """
    reports = []
    for table_rules in rules:
        df = read_table(table_rules.table)
        conditions = dict(table_rules.conditions)
        for index, (rule_name, columns) in enumerate(table_rules.unique.items()):
            min_key_col = f"_original{index}"
            groups_df = df.groupBy(*columns).agg(
                F.min(key).alias(min_key_col), F.count("*").alias("n")
            )
            duplicates_df = groups_df.filter("n > 1").drop("n")
            df = join_lookup(df, duplicates_df, columns, "left", spread_by=[key])
            conditions[rule_name] = f"{key} > {min_key_col}"
        violations = broken_rules(conditions)
        reports.append(
            df.select(F.lit(table_rules.table).alias("table_name"), key, violations)
        )
    return union_all(reports).filter("size(broken_rules) > 0")


def orphan_keys(read_table: TableReader, keys: Sequence[ForeignKey]) -> DataFrame:
    """Count null and orphaned values for each foreign key.

    Values are pre-aggregated before being matched to the referenced table, and all foreign keys
    share one aggregation, so a hot value shuffles one row per task and no broadcast is needed.
    """
    table_names = {name for fk in keys for name in (fk.table, fk.target)}
    tables = {name: read_table(name) for name in table_names}
    spark = next(iter(tables.values())).sparkSession
    tagged_dfs = [
        spark.range(len(keys), numPartitions=1).selectExpr(
            "id AS key", "false AS is_use"
        )
    ]
    for index, fk in enumerate(keys):
        for table, column, is_reference in (
            (fk.table, fk.column, True),
            (fk.target, fk.target_column, False),
        ):
            tag_exprs = (f"{index} AS key", f"{is_reference} AS is_use")
            tagged_dfs.append(
                tables[table].selectExpr(*tag_exprs, f"{quoted(column)} AS value")
            )
    value_counts_df = (
        union_all(tagged_dfs)
        .groupBy("key", "value")
        .agg(
            F.count_if("is_use").alias("uses"), F.bool_and("is_use").alias("is_missing")
        )
    )
    is_orphan = "is_missing AND value IS NOT NULL"
    totals_df = value_counts_df.groupBy("key").agg(
        F.expr("sum(uses) AS checked_rows"),
        F.expr("sum(if(value IS NULL, uses, 0)) AS null_rows"),
        F.expr(f"sum(if({is_orphan}, uses, 0)) AS orphan_rows"),
        F.expr(f"count_if({is_orphan}) AS orphan_keys"),
    )
    return totals_df.select(
        F.get(F.lit([fk.table for fk in keys]), "key").alias("table_name"),
        F.get(F.lit([fk.column for fk in keys]), "key").alias("column_name"),
        *totals_df.columns[1:],
    )
