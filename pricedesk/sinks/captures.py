"""Storage for captures and downloads, with support for removing expired items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.operators.retention import PAGE, WORKBOOK
from pricedesk.sinks.cleanup import free_space
from pricedesk.sinks.snapshots import CompanionTable, PartitionSpec, SnapshotTable
from pricedesk.sources.schemas import SCHEMAS
from pricedesk.workspace import scratch_tables

_REMOVAL_LOG_SCHEMA = "kind string, item_id bigint, run_id bigint, fetched_at timestamp_ntz, n_bytes bigint, action string"
# Table name and ID column for each item kind.
_TABLE_AND_KEY_BY_KIND = {
    PAGE: ("report_pages", "capture_id"),
    WORKBOOK: ("workbooks", "download_id"),
}


class CaptureStore:
    """The ``report_pages`` and ``workbooks`` tables and the ``removed_items`` log, partitioned by fetch date.

    All three are updated in one atomic commit, so an item is always either stored or logged as removed.
    ``free_space`` then deletes the files that contained the removed items.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.folder = store_dir
        self.log = SnapshotTable(
            spark,
            f"{store_dir}/removed_items",
            _REMOVAL_LOG_SCHEMA,
            PartitionSpec("day", "fetched_at"),
        )

    def table(self, kind: str) -> CompanionTable:
        """Return the pages or workbooks table, depending on ``kind``."""
        name, _ = _TABLE_AND_KEY_BY_KIND[kind]
        return CompanionTable(self.log, name, SCHEMAS[name].toDDL())

    def add(self, kind: str, fetches: DataFrame) -> None:
        """Deduplicate and append fetches, skipping any that are already stored or were previously removed."""
        table, (_, key) = self.table(kind), _TABLE_AND_KEY_BY_KIND[kind]
        days = table.dates_of(fetches)
        known_ids = table.read(days).select(key).union(_ids(self.log.read(days), kind))
        new_fetches = fetches.join(known_ids, key, "left_anti")
        if days := table.dates_of(new_fetches):
            table.extend(new_fetches.dropDuplicates([key]), days)
            self.log.annotate(table.as_note())

    def remove(self, items: DataFrame) -> None:
        """Delete and log the given ``assign_retention_actions`` rows, rewriting only the affected partitions."""
        with scratch_tables(items.sparkSession) as materialize:
            items, commit_metadata = materialize(items), {}
            if not (days := self.log.dates_of(items)):
                return
            for kind, (_, key) in _TABLE_AND_KEY_BY_KIND.items():
                table = self.table(kind)
                table.replace(
                    days, table.read(days).join(_ids(items, kind), key, "left_anti")
                )
                commit_metadata |= table.as_note()
            self.log.replace(
                days, self.log.read(days).unionByName(items), commit_metadata
            )

    def free_space(self) -> list[str]:
        """Apply ``cleanup.free_space`` to the store."""
        return free_space(
            self.folder, [self.log, *map(self.table, _TABLE_AND_KEY_BY_KIND)]
        )


def _ids(items: DataFrame, kind: str) -> DataFrame:
    return items.filter(F.col("kind") == kind).select(
        F.col("item_id").alias(_TABLE_AND_KEY_BY_KIND[kind][1])
    )
