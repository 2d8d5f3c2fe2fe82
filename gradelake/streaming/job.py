"""Base class and helpers for checkpointed streaming jobs, run on an interval or until caught up."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gradelake.operators.frames import empty_frame
from gradelake.operators.joins import is_broadcastable
from gradelake.operators.merge import LOG_NUMBER_COL
from gradelake.operators.topics import filter_by_tables
from gradelake.schemas import MESSAGE_KEY, SourceTable
from gradelake.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "30 seconds"


def configure_stream_writer(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and the trigger interval ``every`` (``availableNow`` if None)."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger)


@contextmanager
def read_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Share a batch among several writers so that each does not re-read it from the source.

    Messages take about ten times more space in Spark's cache than in Parquet, and a cached block
    cannot be split across tasks, so only small batches are cached. A large batch is read from its
    input files or, if it has none, materialized to a scratch table.
    """
    if not is_broadcastable(batch):
        yield batch if batch.inputFiles() else materialize(batch)
        return
    batch.persist().count()
    try:
        yield batch
    finally:
        batch.unpersist()


class StoredTable(Protocol):
    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...


class StreamJob(ABC):
    """A job that applies each micro-batch of a stream to stored tables.

    Spark replays the unfinished batch after a restart, so :meth:`apply` must be idempotent.
    Event-time jobs keep their state in tables rather than in a state store, and therefore need
    no watermark: late messages are never dropped.
    """

    output: StoredTable
    # The source tables whose topics the job consumes, and the bronze columns it requires.
    sources: Sequence[SourceTable] = ()
    columns: Sequence[str] = ("value", *MESSAGE_KEY, "ingestion_timestamp")
    # The id of the current micro-batch. A replayed batch has the same id and the same rows.
    batch_number = 0

    def seed(self, load_snapshot: Callable[[str], DataFrame]) -> None:
        """Initialize state from silver snapshots, loaded by table name, unless state exists.

        By default, a job starts with empty state.
        """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to the job's ``sources``, if any, and select its ``columns``.

        Pushdown only works here: the scan is already fixed when a batch reaches :meth:`apply`.
        """
        filtered_df = (
            filter_by_tables(stream, *self.sources) if self.sources else stream
        )
        return filtered_df.select(
            *[
                name
                for name in filtered_df.columns
                if name in (*self.columns, LOG_NUMBER_COL)
            ]
        )

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    def start(
        self, stream: DataFrame, checkpoint: str, every: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start processing ``stream``, resuming from ``checkpoint``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            start_time, self.batch_number = time.monotonic(), batch_id
            with scratch_scope():
                self.apply(batch)
            elapsed = time.monotonic() - start_time
            log.info(
                "%s applied batch %d in %.1f s.", type(self).__name__, batch_id, elapsed
            )

        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        return configure_stream_writer(writer, checkpoint, every).start()

    def catch_up(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Process all available data, then stop and return the output table."""
        self.start(stream, checkpoint, every=None).awaitTermination()
        if not self.output.exists():
            self.apply(empty_frame(stream.sparkSession, self.prepare(stream).schema))
        return self.output.read()
