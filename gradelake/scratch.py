"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gradelake.files import ManagedDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="gradelake-")


def _allocate_folder(spark: SparkSession, prefix: str) -> ManagedDirectory:
    folder = ManagedDirectory(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"
    )
    folder.keep_until_exit()
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return _allocate_folder(spark, prefix).path


def _materialize(rows: DataFrame, folder: ManagedDirectory) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, with truncated lineage and a known size.

    The table is deleted when the enclosing :func:`scratch_scope`, or else the application, exits.
    """
    folder = _allocate_folder(rows.sparkSession, "rows")
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)
    return _materialize(rows, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block on exit, as required for long-running streams."""
    folders: list[ManagedDirectory] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


class IterationStore:
    """Materializes the state of an iterative job, retaining only the latest ``keep`` iterations."""

    def __init__(self, keep: int = 2) -> None:
        self._keep = keep
        self._folders: list[ManagedDirectory] = []

    def save(self, state_df: DataFrame) -> DataFrame:
        """Materialize ``state_df``, which may be derived from any retained iteration."""
        self._folders.append(_allocate_folder(state_df.sparkSession, "iteration"))
        materialized_df = _materialize(state_df, self._folders[-1])
        if len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return materialized_df
