"""Route bronze messages to valid changes or quarantine, and recover quarantined messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelake.operators.changes import (
    LOG_ORDER,
    classify,
    unwrap_change_payloads,
    valid_changes,
)
from gradelake.operators.joins import join_lookup
from gradelake.schemas import BRONZE_SCHEMA, LONG, MESSAGE_KEY, STRING, extend_schema
from gradelake.scratch import materialize
from gradelake.session import run_concurrently
from gradelake.sinks.events import EventTable
from gradelake.sinks.quarantine import Quarantine
from gradelake.streaming.job import StreamJob, read_once

VALID_CHANGE_SCHEMA = extend_schema(BRONZE_SCHEMA, op=STRING, ts_ms=LONG, id=LONG)


class Triage(StreamJob):
    """Writes each message once, to ``<folder>/valid_changes`` or ``<folder>/quarantine``.

    Tombstones are dropped. The job's output is the quarantine table.
    """

    columns = BRONZE_SCHEMA.names

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.valid = EventTable(
            spark, f"{folder}/valid_changes", VALID_CHANGE_SCHEMA, "kafka_timestamp"
        )
        self.output = self.quarantine = Quarantine(spark, f"{folder}/quarantine")

    def apply(self, batch: DataFrame) -> None:
        with read_once(batch) as bronze_df:
            classified = classify(bronze_df).select(
                *VALID_CHANGE_SCHEMA.names, "reason"
            )
            writes = [
                lambda: self.valid.append_new_from(
                    bronze_df, MESSAGE_KEY, valid_changes
                ),
                lambda: self.quarantine.admit(classified),
            ]
            run_concurrently(batch.sparkSession, writes)

    def recover_wrapped(self) -> DataFrame:
        """Move wrapped but otherwise valid changes out of quarantine and return them.

        They are appended to the valid table before removal, so a crash in between loses no data.
        """
        recovered = materialize(
            unwrap_change_payloads(self.quarantine.read().select(*BRONZE_SCHEMA.names))
        )
        self.valid.append_new(recovered, MESSAGE_KEY)
        self.quarantine.release(recovered)
        return recovered

    def with_is_latest(self, changes: DataFrame) -> DataFrame:
        """Add ``is_latest``: whether each already stored change is the latest for its key."""
        key_cols = ["topic", "id"]
        log_position = F.struct(*LOG_ORDER)
        keys_df = changes.select(*key_cols).distinct()
        history = join_lookup(
            self.valid.read(), keys_df, key_cols, "left_semi", spread_by=MESSAGE_KEY
        )
        latest_positions = history.groupBy(*key_cols).agg(
            F.max(log_position).alias("last")
        )
        joined = join_lookup(changes, latest_positions, key_cols, spread_by=MESSAGE_KEY)
        return joined.select(
            *changes.columns, (log_position == F.col("last")).alias("is_latest")
        )
