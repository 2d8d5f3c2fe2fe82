"""Append-only event tables, partitioned so that a batch reads only the time ranges it covers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradelake.files import StoragePath
from gradelake.functions.times import MINUTE, period_number, utc_date
from gradelake.operators.frames import empty_frame
from gradelake.operators.joins import is_broadcastable
from gradelake.operators.pruning import split_by_keys
from gradelake.schemas import LONG, extend_schema
from gradelake.scratch import materialize

SLOT_SECONDS = 5 * MINUTE
_MAX_SLOTS = 10_000


class EventTable:
    """A plain Parquet table partitioned by the UTC date of the non-null ``time`` column.

    Each row also stores its five-minute time slot, so Parquet statistics can skip files within a
    partition. This lets the table serve as streaming state: it retains events indefinitely, but
    each batch reads only the slots it covers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time: str
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._slot = period_number(time, SLOT_SECONDS).alias("_slot")
        self._day = utc_date(time).cast("string").alias("event_date")

    def exists(self) -> bool:
        return StoragePath(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        return self._scan(self._stored_days()).drop("_slot")

    def around(self, events_df: DataFrame) -> DataFrame:
        """Return a superset of the stored events in the time slots covered by ``events_df``."""
        days = self._stored_days()
        if not days:
            return empty_frame(self.spark, self.schema)
        slots_df = events_df.select(self._slot, self._day).distinct().orderBy("_slot")
        slot_rows = slots_df.limit(_MAX_SLOTS + 1).collect()
        if len(slot_rows) > _MAX_SLOTS:
            return self.read()
        existing_df = self._scan(days & {row["event_date"] for row in slot_rows})
        in_list = ", ".join(str(row["_slot"]) for row in slot_rows)
        return existing_df.filter(f"_slot IN ({in_list or 'NULL'})").drop("_slot")

    def append(self, events_df: DataFrame) -> None:
        """Append all rows. Not idempotent: a replay writes duplicates."""
        output_df = events_df.select(*self.schema.names, self._slot, self._day)
        # Hadoop stages files by attempt ID. A new ID prevents this job from committing
        # files left behind by a killed job.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": str(uuid4().int % 2**31)
        }
        writer = output_df.sortWithinPartitions("event_date", "_slot").write.options(
            **attempt_conf
        )
        writer.parquet(self.path, mode="append", partitionBy="event_date")

    def append_new(
        self,
        events_df: DataFrame,
        keys: Sequence[str],
        pruning_df: DataFrame | None = None,
    ) -> None:
        """Append one row for each key not already in the table, so replays are idempotent.

        The keys must determine the event time. ``events_df`` is also scanned to find its slots,
        unless ``pruning_df`` is given: a cheaper DataFrame that covers all of its event times.
        """
        existing_df = self.around(events_df if pruning_df is None else pruning_df)
        self.append(_filter_new_events(events_df, existing_df, keys))

    def append_new_from(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        decode: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Like :meth:`append_new` for ``decode(batch_df)``, where ``batch_df`` is cheap to rescan.

        ``decode`` must map each row independently to at most one event with the same keys and time.
        For large batches, only potential duplicates are shuffled. All other events are written by
        the task that reads them, so their payloads never accumulate in a shuffle partition.
        """
        if is_broadcastable(batch_df):
            self.append_new(decode(batch_df), keys, batch_df)
            return
        incoming_df = self._hashed(batch_df, keys)
        existing_df = self._hashed(self.around(batch_df), keys)
        counts_df = (
            incoming_df.select("_hash")
            .union(existing_df.select("_hash"))
            .groupBy("_hash")
            .count()
        )
        duplicate_hashes_df = materialize(counts_df.filter("count > 1").select("_hash"))
        candidates_df, unique_df = (
            decode(df) for df in split_by_keys(incoming_df, duplicate_hashes_df)
        )
        existing_matches_df, _ = split_by_keys(existing_df, duplicate_hashes_df)
        self.append(
            unique_df.unionByName(
                _filter_new_events(candidates_df, existing_matches_df, keys)
            )
        )

    def _hashed(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a non-null ``_hash`` column that matches for equal keys, regardless of input type."""
        typed_keys = [F.col(key).cast(self.schema[key].dataType) for key in keys]
        return df.withColumn("_hash", F.xxhash64(*typed_keys))

    def _stored_days(self) -> set[str]:
        names = StoragePath(self.spark, self.path).names()
        return {name.removeprefix("event_date=") for name in names if "=" in name}

    def _scan(self, days: set[str]) -> DataFrame:
        schema = extend_schema(self.schema, _slot=LONG)
        if not days:
            return empty_frame(self.spark, schema)
        partition_paths = [f"{self.path}/event_date={day}" for day in sorted(days)]
        return self.spark.read.schema(schema).parquet(*partition_paths)


def _filter_new_events(
    events_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return events_df.dropDuplicates(list(keys)).join(
        existing_df.select(*keys), list(keys), "left_anti"
    )
