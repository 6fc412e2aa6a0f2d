"""Append-only Parquet tables for immutable records where duplicates are harmless."""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricedesk.sinks.cleanup import free_space
from pricedesk.sinks.manifests import TableFolder
from pricedesk.sinks.tables import empty_dataframe

# Compaction triggers at this many small loads. Jobs that already opened them can keep reading them for a day.
MERGE_AT, _GRACE = 8, timedelta(days=1)
_MERGED_AT = "_merged_at"


class AppendOnlyTable:
    """A table stored in ``<path>/load=<random>/part=<value>``, with a manifest of each load's partitions and size.

    Writers use optimistic concurrency: on a conflict, the commit is retried against the latest manifest. Small loads
    are compacted as they accumulate, which keeps the file count low regardless of the number of batches. Compacted
    rows are sorted by ``sort_cols``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_cols: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._order = sort_cols
        self._folder = TableFolder(spark, path)
        self.refresh()

    def refresh(self) -> None:
        """Reload the latest manifest to pick up commits from other writers."""
        self._manifest = self._folder.newest_manifest() or {"number": 0, "loads": {}}

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self._manifest["loads"]

    @property
    def version(self) -> int:
        """The number of committed loads and compactions."""
        return self._manifest["number"]

    @property
    def parts(self) -> set[str]:
        """The values of the non-empty partitions."""
        return {
            partition
            for load in self._manifest["loads"].values()
            for partition in load["parts"]
        }

    def append(self, df: DataFrame) -> None:
        """Append rows without a shuffle. ``df`` must have the table's columns and the ``part`` partition column."""
        self._commit(df)
        if len(small_loads := self._small_loads()) >= MERGE_AT:
            self._commit(
                self.arranged(self._read(small_loads)), in_place_of=small_loads
            )
            for name in small_loads:
                self._folder.publish(f"{name}/{_MERGED_AT}", str(time.time()))
            free_space(self.path, [self], _GRACE)

    def append_with(
        self,
        other_tables: Sequence[AppendOnlyTable],
        df: DataFrame,
        table_index_col: str,
    ) -> None:
        """Append rows to multiple tables in a single pass.

        ``table_index_col`` selects each row's target: 0 for this table, and 1 onward for ``other_tables``.
        Compaction is deferred to the next ``append``.
        """
        staging_dir = self._folder.new_name("staged=")
        try:
            df.write.parquet(
                f"{self.path}/{staging_dir}", partitionBy=[table_index_col, "part"]
            )
            for directory in self._folder.list(f"{staging_dir}/{table_index_col}=*"):
                table = [self, *other_tables][int(directory.rpartition("=")[2])]
                name = table._folder.new_name("load=")
                self._folder.hand_over(directory, table._folder, name)
                table._register(name)
        finally:
            self._folder.delete(staging_dir)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort rows to produce a few sorted files per partition, as compaction does."""
        return df.hint("rebalance", "part").sortWithinPartitions("part", *self._order)

    def read(self, partitions: Iterable[object]) -> DataFrame:
        """Read the given partitions. All others are pruned before file listing."""
        return self._read(self._manifest["loads"], set(map(str, partitions))).drop(
            "part"
        )

    def drop_superseded(self, grace_period: timedelta = timedelta()) -> list[str]:
        """Delete this application's loads compacted over ``grace_period`` ago; return those of other applications."""
        cutoff = time.time() - grace_period.total_seconds()
        marker_files = self._folder.list(f"load=*/{_MERGED_AT}")
        expired_loads = [
            marker.partition("/")[0]
            for marker in marker_files
            if float(self._folder.read(marker)) <= cutoff
        ]
        for name in filter(self._folder.is_own, expired_loads):
            self._folder.delete(name)
        return [
            f"{self.path}/{name}"
            for name in expired_loads
            if not self._folder.is_own(name)
        ]

    def _small_loads(self) -> list[str]:
        """Return compaction candidates: the largest set of loads in which none exceeds half of the combined size.

        Each compacted row therefore moves to a load at least twice the size of its previous one.
        """
        loads = self._manifest["loads"]
        names = sorted(loads, key=lambda name: loads[name]["bytes"])
        sizes = [loads[name]["bytes"] for name in names]
        eligible_counts = (
            count
            for count, total in enumerate(accumulate(sizes), 1)
            if 2 * sizes[count - 1] <= total
        )
        return names[: max(eligible_counts, default=0)]

    def _read(
        self, loads: Iterable[str], partitions: set[str] | None = None
    ) -> DataFrame:
        load_partitions = (
            (name, partition)
            for name in loads
            for partition in self._manifest["loads"][name]["parts"]
        )
        paths = [
            f"{self.path}/{name}/part={partition}"
            for name, partition in load_partitions
            if partitions is None or partition in partitions
        ]
        schema = StructType(list(self.schema)).add("part", "string")
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _commit(self, df: DataFrame, in_place_of: Sequence[str] = ()) -> None:
        name = self._folder.new_name("load=")
        df.write.parquet(f"{self.path}/{name}", partitionBy="part")
        self._register(name, in_place_of)

    def _register(self, name: str, in_place_of: Sequence[str] = ()) -> None:
        if not (
            partitions := [
                directory.rpartition("=")[2]
                for directory in self._folder.list(f"{name}/part=*")
            ]
        ):
            self._folder.delete(name)
            return
        new_load = {name: {"parts": partitions, "bytes": self._folder.size(name)}}
        while True:
            retained_loads = {
                load_name: load
                for load_name, load in self._manifest["loads"].items()
                if load_name not in in_place_of
            }
            manifest = {
                "number": self._manifest["number"] + 1,
                "loads": retained_loads | new_load,
            }
            if self._folder.commit(manifest):
                self._manifest = manifest
                return
            self.refresh()
