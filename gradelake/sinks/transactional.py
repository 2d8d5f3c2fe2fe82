"""Keyed state in a catalog table whose format supports ``MERGE INTO``.

When such a format is installed, this replaces :class:`~gradelake.sinks.keyed.KeyedTable` for
silver tables. The table stores ``_rank`` and ``_deleted`` so that late-arriving changes cannot
overwrite newer versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gradelake.functions.columns import quoted
from gradelake.operators.merge import (
    RANK_COL,
    to_seed_versions,
    newest_versions,
    drop_tombstones,
)


def build_merge_statement(
    target: str, source: str, keys: Sequence[str], columns: Sequence[str]
) -> str:
    """Build SQL that inserts new keys and updates existing ones only with higher-ranked versions."""
    names = [quoted(name) for name in columns]
    return f"""
        MERGE INTO {target} AS kept USING {source} AS incoming
        ON {" AND ".join(f"kept.{quoted(key)} = incoming.{quoted(key)}" for key in keys)}
        WHEN MATCHED AND incoming.{RANK_COL} > kept.{RANK_COL}
            THEN UPDATE SET {", ".join(f"{name} = incoming.{name}" for name in names)}
        WHEN NOT MATCHED
            THEN INSERT ({", ".join(names)}) VALUES ({", ".join(f"incoming.{n}" for n in names)})"""


class TransactionalTable:
    """The catalog table ``name``, created in ``table_format`` if it does not exist."""

    def __init__(
        self, spark: SparkSession, name: str, keys: Sequence[str], table_format: str
    ) -> None:
        self.spark = spark
        self.name = name
        self.keys = keys
        self.table_format = table_format

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return drop_tombstones(self.spark.table(self.name))

    def seed(self, df: DataFrame) -> None:
        if not self.exists():
            to_seed_versions(df).write.saveAsTable(self.name, self.table_format)

    def merge(self, versions_df: DataFrame) -> DataFrame:
        """Merge and return the latest version per key, adding any new columns to the table."""
        latest_df = newest_versions(versions_df, self.keys)
        if not self.exists():
            latest_df.write.saveAsTable(self.name, self.table_format)
            return latest_df
        existing_columns = self.spark.table(self.name).columns
        for field in latest_df.schema:
            if field.name not in existing_columns:
                column_ddl = f"{quoted(field.name)} {field.dataType.simpleString()}"
                self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMN {column_ddl}")
        statement = build_merge_statement(
            self.name, "{winners}", self.keys, latest_df.columns
        )
        latest_df.sparkSession.sql(statement, winners=latest_df)
        return latest_df
