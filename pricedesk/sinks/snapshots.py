"""Crash-safe Parquet tables with upserts and atomic commits.

Overwriting a date partition in place leaves a window in which the old rows are deleted and the new ones
are not yet written, and an upsert cannot recover lost rows. Each update therefore writes its changed
partitions to a new version directory and then commits a small manifest:

    <table>/version=000002-<random>/run_date=2024-01-05/part-....parquet
    <table>/_manifests/000002.json      maps each date to the versions containing its rows

Readers use the latest manifest, so they never see a partial update. Updates do not delete files; see
``cleanup`` for that. If two writers start from the same version, the second commit is rejected.
"""

from __future__ import annotations

import posixpath
import re
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricedesk.functions.calendars import month_start
from pricedesk.sinks.manifests import TableFolder
from pricedesk.sinks.tables import empty_dataframe, write_partitioned

_VERSION_PATTERN = re.compile("version=([0-9]+)-[0-9a-f]+/")
# Once a partition is fragmented across this many versions, the next append to it compacts it.
MAX_FRAGMENTS = 8


@dataclass(frozen=True)
class PartitionSpec:
    """A daily or monthly partition column ``name``, derived from the date or timestamp column ``source``."""

    name: str
    source: str
    monthly: bool = False

    def value(self) -> Column:
        """Return an expression for a row's partition date."""
        day = F.col(self.source).cast("date")
        return month_start(day) if self.monthly else day

    def holds(self, dates: Iterable[date]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return self.value().isin(sorted(dates))


BY_RUN_DATE = PartitionSpec("run_date", "run_date")


class ConcurrentUpdateError(RuntimeError):
    """Another writer changed the table after it was opened."""


class SnapshotTable:
    """A versioned, date-partitioned table. Only the small list of partition dates is held outside Spark."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_spec: PartitionSpec
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.folders = partition_spec
        self._files = TableFolder(spark, path)
        self._manifest = self._newest_manifest() or {
            "number": 0,
            "dates": {},
            "notes": {},
        }

    @property
    def version(self) -> int:
        """The table version, incremented by each update."""
        return self._manifest["number"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Checkpoint metadata, committed atomically with the rows it describes."""
        return self._manifest["notes"]

    @property
    def dates(self) -> set[date]:
        """The dates of all non-empty partitions."""
        return set(map(date.fromisoformat, self._manifest["dates"]))

    def dates_of(self, df: DataFrame) -> set[date]:
        """Return the distinct partition dates of the rows in ``df``."""
        return {day for (day,) in df.select(self.folders.value()).distinct().collect()}

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``dates``. Later updates do not affect the result."""
        selected_dates = self.dates if dates is None else self.dates.intersection(dates)
        return self._read(
            self._folders(self._manifest, map(date.isoformat, sorted(selected_dates)))
        )

    def read_all_versions(self) -> DataFrame:
        """Read all stored rows, including superseded and uncommitted ones."""
        return self._read(self._stored_folders())

    def replace(
        self,
        dates: Iterable[date],
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, which may also create new partitions.

        Disabling ``rebalance`` avoids shuffling large rows, but each task then writes its own file per partition.
        """
        written = self._write(df, rebalance)
        replaced = {day.isoformat() for day in dates}
        retained = {
            day: versions
            for day, versions in self._manifest["dates"].items()
            if day not in replaced
        }
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"{self.path}: rows fall into folders that are not being replaced: {conflicts}"
            )
        self._advance(retained | written, metadata or {})

    def extend(
        self,
        df: DataFrame,
        dates: set[date],
        delete_keys: DataFrame | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append ``df``, whose partition dates are ``dates``, so that small batches of late rows are cheap to add.

        Existing rows that match ``delete_keys`` on all of its columns are deleted. Only the partitions of those keys
        are rewritten, plus any target partitions that already span ``MAX_FRAGMENTS`` versions.
        """
        date_versions = self._manifest["dates"]
        to_rewrite = {
            day
            for day in dates
            if len(date_versions.get(day.isoformat(), "").split()) >= MAX_FRAGMENTS
        }
        if delete_keys is None:
            existing_df = self.read(to_rewrite)
        else:
            to_rewrite |= self.dates_of(delete_keys)
            existing_df = self.read(to_rewrite).join(
                delete_keys, delete_keys.columns, "left_anti"
            )
        written = self._write(existing_df.unionByName(df), rebalance)
        retained = {
            day: versions
            for day, versions in date_versions.items()
            if date.fromisoformat(day) not in to_rewrite
        }
        self._advance(
            retained
            | {
                day: f"{retained.get(day, '')} {version}".strip()
                for day, version in written.items()
            },
            {},
        )

    def annotate(self, metadata: Mapping[str, Any]) -> None:
        """Commit metadata without changing any rows."""
        self._advance(self._manifest["dates"], metadata)

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        metadata: Mapping[str, Any] | None = None,
    ) -> set[date]:
        """Upsert ``changes`` into the table and return the dates of the rewritten partitions.

        ``merge`` takes the union of existing and changed rows and returns the rows to keep. If the key
        does not determine the partition, affected partitions are found by scanning only the key columns.
        ``changes`` is evaluated more than once, so materialize it first if it is expensive.
        """
        if not self.dates:
            self.replace((), merge(changes), metadata)
            return self.dates
        partition_values = changes.select(self.folders.source)
        if self.folders.source not in keys:
            matched_df = self.read().join(
                changes.select(*keys).distinct(), list(keys), "left_semi"
            )
            partition_values = partition_values.union(
                matched_df.select(self.folders.source)
            )
        dates = self.dates_of(partition_values)
        if dates:
            self.replace(dates, merge(self.read(dates).unionByName(changes)), metadata)
        return dates

    def swap(
        self,
        keys_df: DataFrame,
        keys: Sequence[str],
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace all rows matching ``keys_df`` on ``keys`` with ``df``, within the partitions of ``keys_df``.

        ``keys_df`` must be materialized.
        """
        if dates := self.dates_of(keys_df):
            unmatched_df = self.read(dates).join(keys_df, list(keys), "left_anti")
            self.replace(
                dates, unmatched_df.unionByName(df.select(*self.schema.names)), metadata
            )

    def superseded_folders(self, retention: timedelta = timedelta()) -> list[str]:
        """List partition directories not referenced within ``retention`` that no in-flight update can still commit."""
        return [
            f"{self.path}/{folder}"
            for folder in self._superseded(self._stored_folders(), retention)
        ]

    def drop_superseded(self, retention: timedelta = timedelta()) -> list[str]:
        """Delete the ``superseded_folders`` written by this application and return the rest."""
        superseded = self._superseded(stored := self._stored_folders(), retention)
        owned = set(filter(self._files.is_own, superseded))
        empty_versions = set(map(posixpath.dirname, owned)) - {
            posixpath.dirname(folder) for folder in set(stored) - owned
        }
        for folder in (*owned, *empty_versions):
            self._files.delete(folder)
        return [f"{self.path}/{folder}" for folder in superseded if folder not in owned]

    def _superseded(self, stored: Sequence[str], retention: timedelta) -> list[str]:
        referenced = {
            folder
            for manifest in self._recent_manifests(retention)
            for folder in self._folders(manifest, manifest["dates"])
        }
        return [
            folder
            for folder in stored
            if folder not in referenced
            and int(_VERSION_PATTERN.match(folder)[1]) <= self.version
        ]

    def _write(self, df: DataFrame, rebalance: bool) -> dict[str, str]:
        """Write ``df`` as the next version and return a mapping from each date written to the version name."""
        version = self._files.new_name(f"version={self.version + 1:06d}-")
        partition_column = self.folders.name
        output_df = df.to(self.schema).withColumn(
            partition_column, self.folders.value()
        )
        if rebalance:
            write_partitioned(output_df, f"{self.path}/{version}", partition_column)
        else:
            output_df.write.parquet(
                f"{self.path}/{version}", partitionBy=partition_column
            )
        return {
            folder.rpartition("=")[2]: version
            for folder in self._files.list(f"{version}/{partition_column}=*")
        }

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *self.schema.names
        )

    def _advance(
        self, date_versions: Mapping[str, str], metadata: Mapping[str, Any]
    ) -> None:
        manifest = {
            "number": self.version + 1,
            "time": time.time(),
            "dates": date_versions,
            "notes": {**self.notes, **metadata},
        }
        self._commit(manifest)
        self._manifest = manifest

    def _newest_manifest(self) -> dict | None:
        return self._files.newest_manifest()

    def _commit(self, manifest: dict) -> None:
        if not self._files.commit(manifest):
            raise ConcurrentUpdateError(
                f"{self.path} already has an update {manifest['number']}"
            )

    def _recent_manifests(self, retention: timedelta) -> Iterator[dict]:
        """Yield the manifests that were current at any point within the ``retention`` period."""
        manifest = self._manifest
        cutoff = time.time() - retention.total_seconds()
        yield manifest
        while retention and manifest["number"] > 1 and manifest.get("time", 0) > cutoff:
            yield (manifest := self._files.manifest(manifest["number"] - 1))

    def _stored_folders(self) -> list[str]:
        return sorted(
            filter(
                _VERSION_PATTERN.match,
                self._files.list(f"version=*/{self.folders.name}=*"),
            )
        )

    def _folders(self, manifest: dict, days: Iterable[str]) -> list[str]:
        return [
            f"{version}/{self.folders.name}={day}"
            for day in days
            for version in manifest["dates"][day].split()
        ]


class CompanionTable(SnapshotTable):
    """A table whose manifest is stored in a parent table's commit metadata, so that both commit atomically.

    Its updates become visible to other readers once the parent commits the metadata from ``as_note``.
    """

    def __init__(
        self,
        parent: SnapshotTable,
        name: str,
        schema: str,
        partition_spec: PartitionSpec | None = None,
    ):
        self._owner, self._name = parent, name
        super().__init__(
            parent.spark,
            f"{parent.path.rpartition('/')[0]}/{name}",
            schema,
            partition_spec or parent.folders,
        )

    def as_note(self) -> dict[str, Any]:
        """Return the metadata the parent must commit to publish this table's pending updates."""
        return {self._name: self._manifest}

    def _newest_manifest(self) -> dict | None:
        return self._owner.notes.get(self._name)

    def _commit(self, manifest: dict) -> None:
        """Do nothing; the commit is deferred to the parent table's next update."""

    def _recent_manifests(self, retention: timedelta) -> Iterator[dict]:
        committed = (
            manifest["notes"].get(self._name)
            for manifest in self._owner._recent_manifests(retention)
        )
        return filter(None, [self._manifest, *committed])


def build_commit_metadata(*tables: CompanionTable) -> dict[str, Any]:
    """Build the metadata that commits the pending updates of several companion tables."""
    return {
        name: manifest for table in tables for name, manifest in table.as_note().items()
    }
