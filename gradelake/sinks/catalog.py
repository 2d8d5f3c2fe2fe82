"""Typed Parquet tables registered in the Spark catalog for SQL clients and dashboards."""

from __future__ import annotations

import atexit
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from gradelake.files import SUCCESS_MARKER_CONF, StoragePath
from gradelake.functions.columns import quoted, text_literal
from gradelake.operators.frames import conform_to_schema
from gradelake.operators.joins import is_broadcastable
from gradelake.scratch import materialize, create_scratch_folder, scratch_scope
from gradelake.sinks.layout import repartition_by_z_order

MIN_CLUSTERS = 32
_ROWS_PER_CLUSTER = 10_000_000
_FINGERPRINT_PROPERTY = "gradelake.definition"


class ConstraintError(ValueError):
    """Raised when rows violate a constraint in the table definition."""


def column(
    name: str, data_type: DataType, comment: str, required: bool = False
) -> StructField:
    """Build a column for a table definition."""
    return StructField(
        name, data_type, nullable=not required, metadata={"comment": comment}
    )


@dataclass(frozen=True)
class TableDefinition:
    """A table's name, columns and key. If ``partitioned``, the last column is the partition column.

    ``lookups`` are the columns commonly used in selective filters.
    """

    name: str
    comment: str
    key: str
    columns: tuple[StructField, ...]
    partitioned: bool = False
    lookups: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(list(self.columns))

    @property
    def partition_column(self) -> StructField:
        if not self.partitioned:
            raise ValueError(f"{self.name} is not partitioned.")
        return self.columns[-1]

    def check_key(self, rows: DataFrame) -> None:
        """Raise :class:`ConstraintError` if ``rows`` contains null or duplicate keys."""
        key_counts_df = rows.groupBy(self.key).count()
        violation = (
            key_counts_df.filter(F.isnull(self.key) | (F.col("count") > 1))
            .orderBy(self.key)
            .first()
        )
        if violation:
            raise ConstraintError(
                f"{self.name} has {violation[1]} rows with the {self.key} {violation[0]}."
            )


class Database:
    """A catalog database whose tables are stored in subfolders of ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self.location = StoragePath(spark, location).qualified()
        location_literal = text_literal(self.location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {location_literal}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create a uniquely named database that is dropped when the application exits."""
        database = cls(
            spark, f"scratch_{uuid4().hex}", create_scratch_folder(spark, "database")
        )

        def drop_database() -> None:
            is_running = spark.sparkContext._jsc is not None
            if is_running:
                spark.sql(f"DROP DATABASE IF EXISTS {database.name} CASCADE")

        atexit.register(drop_database)
        return database

    def table(self, definition: TableDefinition) -> CatalogTable:
        name = f"{quoted(self.name)}.{quoted(definition.name)}"
        return CatalogTable(
            self.spark, definition, name, f"{self.location}/{definition.name}"
        )


class CatalogTable:
    """An external table. Dropping its catalog entry does not delete its data files."""

    def __init__(
        self, spark: SparkSession, definition: TableDefinition, name: str, location: str
    ) -> None:
        self.spark = spark
        self.definition = definition
        self.name = name
        self.location = location

    def exists(self) -> bool:
        """Return whether the table's last full write completed."""
        return StoragePath(self.spark, self.location).is_complete()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.definition.schema).parquet(self.location)

    def replace(self, rows: DataFrame, clustered: bool = False) -> DataFrame:
        """Overwrite the table with ``rows``, register it in the catalog, and read it back.

        ``clustered`` adds a Z-ordering pass, so filters on any lookup column can skip most files.
        """
        self._refuse_managed_namesake()
        self._refuse_nulls(rows)
        definition = self.definition
        partition_cols = (
            [definition.partition_column.name] if definition.partitioned else []
        )
        with scratch_scope():
            if clustered and definition.lookups:
                rows = materialize(conform_to_schema(rows, definition.schema))
                num_clusters = max(MIN_CLUSTERS, rows.count() // _ROWS_PER_CLUSTER)
                rows = repartition_by_z_order(
                    rows,
                    definition.lookups,
                    num_clusters,
                    definition.key,
                    partition_cols,
                )
            else:
                rows = self.laid_out(rows)
            writer = rows.write.option(SUCCESS_MARKER_CONF, True).options(
                partitionOverwriteMode="static"
            )
            writer.parquet(self.location, mode="overwrite", partitionBy=partition_cols)
        self.declare()
        return self.read()

    def declare(self) -> None:
        """Sync the catalog entry with the table definition and data files.

        The entry is recreated only if the definition or location has changed, so any other
        metadata set on it is otherwise preserved.
        """
        sql = self.spark.sql
        statement = self._create_statement()
        fingerprint = sha256(statement.encode()).hexdigest()
        if self.spark.catalog.tableExists(self.name):
            stored_property = sql(
                f"SHOW TBLPROPERTIES {self.name} ({_FINGERPRINT_PROPERTY})"
            ).first()
            if stored_property["value"] != fingerprint:
                self._refuse_managed_namesake()
                sql(f"DROP TABLE {self.name}")
        sql(f"{statement} TBLPROPERTIES ({_FINGERPRINT_PROPERTY} '{fingerprint}')")
        if self.definition.partitioned:
            sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        else:
            sql(f"REFRESH TABLE {self.name}")

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the schema and repartition to avoid small files in each partition."""
        rows = conform_to_schema(rows, self.definition.schema)
        if not self.definition.partitioned:
            return rows
        partition_col = self.definition.partition_column.name
        if is_broadcastable(rows):
            # Rebalancing a small input would leave a single task writing all files sequentially.
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, partition_col
            )
        return rows.hint("rebalance", partition_col)

    def _refuse_managed_namesake(self) -> None:
        catalog = self.spark.catalog
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{self.name} is not external; replacing it would lose its data."
            )

    def _refuse_nulls(self, rows: DataFrame) -> None:
        """Check NOT NULL constraints early, as the write only fails after deleting the old rows."""
        required = [
            field.name for field in self.definition.columns if not field.nullable
        ]
        null_condition = " OR ".join(f"{quoted(name)} IS NULL" for name in required)
        if required and self.exists() and not rows.filter(null_condition).isEmpty():
            raise ConstraintError(f"{', '.join(required)} must not be null")

    def _create_statement(self) -> str:
        definition = self.definition
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name}",
            f"({', '.join(map(_column_ddl, definition.columns))})",
            f"USING parquet LOCATION {text_literal(self.location)}",
            f"COMMENT {text_literal(definition.comment)}",
        ]
        if definition.partitioned:
            clauses.append(
                f"PARTITIONED BY ({quoted(definition.partition_column.name)})"
            )
        return " ".join(clauses)


def _column_ddl(field: StructField) -> str:
    parts = [quoted(field.name), field.dataType.simpleString()]
    if not field.nullable:
        parts.append("NOT NULL")
    if "comment" in field.metadata:
        parts.append(f"COMMENT {text_literal(field.metadata['comment'])}")
    return " ".join(parts)
