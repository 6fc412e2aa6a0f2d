"""Base classes for streaming jobs: available-now execution and exactly-once aggregation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pricedesk.sinks.cleanup import READER_GRACE_PERIOD, free_space
from pricedesk.sinks.snapshots import PartitionSpec, SnapshotTable
from pricedesk.workspace import scratch_tables

BY_FETCH_DAY = PartitionSpec("day", "fetched_at")


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``<out_dir>/<name>``."""

    name: str

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.folder = f"{out_dir}/{self.name}"
        self._opened: list[SnapshotTable] = []

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a restart, Spark replays an unfinished batch with the same ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def drain(
        self, stream: DataFrame, grace: timedelta = READER_GRACE_PERIOD
    ) -> DataFrame:
        """Process all input that arrived since the last run, call ``free_space``, and return the result."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        ).foreachBatch(self.apply)
        writer.trigger(availableNow=True).start().awaitTermination()
        free_space(self.folder, self.tables(), grace)
        return self.result()

    def table(
        self, name: str, schema: str, partition_spec: PartitionSpec
    ) -> SnapshotTable:
        """Open one of the job's tables."""
        self._opened.append(
            SnapshotTable(self.spark, f"{self.folder}/{name}", schema, partition_spec)
        )
        return self._opened[-1]

    def tables(self) -> list[SnapshotTable]:
        """Return all tables that the job updates."""
        return self._opened


class CaptureAggregationJob(StreamJob):
    """A job that aggregates captures, and so must process each capture exactly once.

    Processed capture IDs are stored for deduplication, partitioned by fetch day. The totals are committed first,
    together with the batch ID, followed by the capture IDs. A batch replayed after a restart therefore finds
    either nothing committed, or its own batch ID, in which case only the second commit remains.
    """

    totals: SnapshotTable

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.counted = self.table(
            "counted_captures",
            "capture_id bigint, fetched_at timestamp_ntz",
            BY_FETCH_DAY,
        )

    @abstractmethod
    def extract(self, pages: DataFrame) -> DataFrame:
        """Return at most one row per page row, with capture_id, fetched_at and the columns that ``add`` needs."""

    @abstractmethod
    def add(self, captures: DataFrame, notes: Mapping[str, int]) -> None:
        """Add new, deduplicated captures to ``totals`` in a single commit, with ``notes`` as its metadata."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark) as materialize:
            self._count(
                materialize(self.extract(batch).dropDuplicates(["capture_id"])),
                batch_id,
            )

    def _count(self, captures: DataFrame, batch_id: int) -> None:
        days = self.counted.dates_of(captures)
        if not days:
            return
        seen_captures = self.counted.read(days)
        new_captures = captures.join(seen_captures, "capture_id", "left_anti")
        if self.totals.notes.get("batch_id") != batch_id:
            self.add(new_captures, {"batch_id": batch_id})
        self.counted.replace(
            days, seen_captures.union(new_captures.select(*seen_captures.columns))
        )

    def result(self) -> DataFrame:
        return self.totals.read()
