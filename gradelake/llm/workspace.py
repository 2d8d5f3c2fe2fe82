"""Temporary storage of corpus-sized intermediate tables on a shared file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gradelake.files import ManagedDirectory
from gradelake.scratch import get_shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


class Workspace:
    """Truncates lineage by writing tables that survive executor loss, and deletes them on exit."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, ManagedDirectory]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*[table for table, _ in self._tables])

    def store(self, rows: DataFrame, compress: bool = True) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the files.

        Disable ``compress`` for tables of hashes, where compression only adds overhead.
        """
        spark = rows.sparkSession
        folder = ManagedDirectory(
            spark, f"{get_shared_folder(spark)}/corpus-{uuid4().hex}"
        )
        folder.keep_until_exit()
        with _eager_shuffle_cleanup(spark):
            rows.write.options(
                **({} if compress else _UNCOMPRESSED_WRITE_OPTIONS)
            ).mode("append").parquet(folder.path)
        table = spark.read.schema(rows.schema).parquet(folder.path)
        self._tables.append((table, folder))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`. They must not be read afterwards."""
        for table in tables:
            index = next(
                i
                for i, (stored_table, _) in enumerate(self._tables)
                if stored_table is table
            )
            self._tables.pop(index)[1].remove()


def materialize_for_application(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for the application's lifetime, so a returned lazy plan can read them."""
    return Workspace().store(rows)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files when it completes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
