"""Immutable Parquet directories that provide consistent reads without a table format.

Every write goes to a new numbered directory, a *segment*, which is committed only once Spark has
written its ``_SUCCESS`` marker. An interrupted job therefore leaves the table unchanged. The name
``00000003-00000007`` means that write 7 supersedes all writes from 3 on. Concurrent writers are
not supported.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradelake.files import SUCCESS_MARKER_CONF, StoragePath, ManagedDirectory
from gradelake.operators.frames import union_all

# How long to retain a superseded segment for queries that may still be reading it.
RETENTION_SECONDS = 6 * 3600

_SEGMENT_NAME_PATTERN = re.compile(r"(\d+)-(\d+)")


@dataclass(frozen=True)
class Segment:
    first: int
    last: int
    path: str


class SegmentedTable:
    """A table stored as segments. Used directly, it suits results that are fully overwritten."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retention_seconds: float = RETENTION_SECONDS,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._retention_seconds = retention_seconds
        self._own: dict[Segment, ManagedDirectory] = {}
        self._replaced_at: dict[Segment, float] = {}
        self._opened: dict[Segment, DataFrame] = {}

    def exists(self) -> bool:
        return bool(self.segments())

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first."""
        active: list[Segment] = []
        for segment in sorted(self._listing(), key=lambda seg: seg.last, reverse=True):
            is_superseded = bool(active) and segment.last >= active[0].first
            if (
                not is_superseded
                and StoragePath(self.spark, segment.path).is_complete()
            ):
                active.insert(0, segment)
        self._opened = {seg: self._opened[seg] for seg in active if seg in self._opened}
        return active

    def leftovers(self) -> list[str]:
        """Return superseded and orphaned directories for a retention policy to remove.

        A run cleans up only its own segments, and only after the retention period.
        """
        active = self.segments()
        latest_number = active[-1].last if active else 0
        older = [seg for seg in self._listing() if seg.last < latest_number]
        return sorted(seg.path for seg in older if seg not in active)

    def read(self) -> DataFrame:
        return self._scan(self._existing_segments())

    def replace(self, rows: DataFrame, **options: str | int) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and read it back."""
        return self._write(rows, self.segments(), **options)

    def _listing(self) -> list[Segment]:
        matches = map(
            _SEGMENT_NAME_PATTERN.fullmatch, StoragePath(self.spark, self.path).names()
        )
        return [
            Segment(int(m[1]), int(m[2]), f"{self.path}/{m[0]}") for m in matches if m
        ]

    def _existing_segments(self) -> list[Segment]:
        segments = self.segments()
        if not segments:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return segments

    def _next_number(self) -> int:
        return max((segment.last for segment in self._listing()), default=0) + 1

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        """Read ``segments``. They are immutable, so each one's files are listed only once."""
        for segment in segments:
            if segment not in self._opened:
                self._opened[segment] = self.spark.read.parquet(segment.path)
        return union_all(self._opened[segment] for segment in segments)

    def _write(
        self, rows: DataFrame, superseded: Sequence[Segment] = (), **options: str | int
    ) -> DataFrame:
        """Write a segment that replaces the newest ones, ``superseded``, and read it back."""
        last = self._next_number()
        first = superseded[0].first if superseded else last
        segment = Segment(first, last, f"{self.path}/{first:08d}-{last:08d}")
        directory = ManagedDirectory(self.spark, segment.path)
        rows.write.option(SUCCESS_MARKER_CONF, True).options(**options).parquet(
            segment.path
        )
        self._own[segment] = directory
        self._opened[segment] = self.spark.read.schema(rows.schema).parquet(
            segment.path
        )
        self._retire(superseded)
        return self._opened[segment]

    def _retire(self, superseded: Sequence[Segment]) -> None:
        now = time.monotonic()
        self._replaced_at.update({seg: now for seg in superseded if seg in self._own})
        for segment, replaced_at in list(self._replaced_at.items()):
            if now - replaced_at >= self._retention_seconds:
                self._own.pop(segment).remove()
                del self._replaced_at[segment]
