"""Readers that load the application's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradelake import schemas
from gradelake.files import StoragePath
from gradelake.operators.frames import conform_to_schema
from gradelake.operators.merge import DELETED_COL, drop_tombstones
from gradelake.sinks.keyed import KeyedTable

_CATALOG_PREFIX = "catalog:"
_BATCH_BYTES_PER_CORE = 256 << 20
_KEYS_BY_TABLE = {
    **{table.name: table.keys for table in (*schemas.CDC_TABLES, schemas.STATUSES)},
    **{
        dimension.name: (dimension.key, "start_date")
        for dimension in schemas.DIMENSIONS
    },
}


def parse_catalog_name(location: str) -> str | None:
    """Return the name from a ``catalog:<name>`` location, or None if the location is a path."""
    return (
        location.removeprefix(_CATALOG_PREFIX)
        if location.startswith(_CATALOG_PREFIX)
        else None
    )


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet directory or file with ``schema``, or the table ``catalog:<name>``."""
    # By default, the file source ignores new files over a week older than the latest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    if name := parse_catalog_name(path):
        return reader.table(name)
    if StoragePath(spark, path).is_file():
        # The file source accepts only directories and globs, so use a glob matching just this file.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return reader.schema(schema).parquet(path)


class Tables:
    """Reads tables under ``folder``, or from a database if ``folder`` is ``catalog:<database>``.

    Within a directory, a table is read from ``<name>`` if the silver jobs maintain it there, and
    otherwise from the Parquet file or directory ``<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._database = parse_catalog_name(self.folder)

    def read(self, name: str) -> DataFrame:
        schema = schemas.TABLE_SCHEMAS[name]
        if self._database:
            df = self.spark.table(f"{self._database}.{name}")
            return conform_to_schema(
                drop_tombstones(df) if DELETED_COL in df.columns else df, schema
            )
        if name in _KEYS_BY_TABLE:
            silver_table = KeyedTable(
                self.spark, f"{self.folder}/{name}", _KEYS_BY_TABLE[name]
            )
            if silver_table.exists():
                return silver_table.read().select(*schema.names)
        return self.spark.read.schema(schema).parquet(self._export(name))

    def stream(self, name: str, at_once: bool = False) -> DataFrame:
        """Stream a log table. Unless ``at_once``, batch size is capped based on the core count."""
        cores = self.spark.sparkContext.defaultParallelism
        max_bytes = None if at_once else cores * _BATCH_BYTES_PER_CORE
        location = f"{self.folder}.{name}" if self._database else self._export(name)
        return read_table_stream(
            self.spark, location, schemas.TABLE_SCHEMAS[name], max_bytes
        )

    def _export(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def bronze(self) -> DataFrame:
        return self.read("bronze_changes")

    @property
    def attempts(self) -> DataFrame:
        return self.read(schemas.ATTEMPTS.name)

    @property
    def answers(self) -> DataFrame:
        return self.read(schemas.ANSWERS.name)

    @property
    def sessions(self) -> DataFrame:
        return self.read(schemas.SESSIONS.name)

    @property
    def exams(self) -> DataFrame:
        return self.read(schemas.EXAMS.name)

    @property
    def questions(self) -> DataFrame:
        return self.read(schemas.QUESTIONS.name)

    @property
    def statuses(self) -> DataFrame:
        return self.read(schemas.STATUSES.name)

    @property
    def student_history(self) -> DataFrame:
        return self.read(schemas.STUDENT_HISTORY.name)

    @property
    def teacher_history(self) -> DataFrame:
        return self.read(schemas.TEACHER_HISTORY.name)
