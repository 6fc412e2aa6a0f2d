"""Deduplicated page storage, with exactly one capture per run and URL."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.operators.intake import PAGE_KEY, compare_captures, keep_latest_captures
from pricedesk.sinks.cleanup import READER_GRACE_PERIOD, free_space
from pricedesk.sinks.run_index import BUCKETS, RunIndex
from pricedesk.sinks.snapshots import PartitionSpec, SnapshotTable
from pricedesk.sources.schemas import SCHEMAS
from pricedesk.workspace import scratch_tables


class PageStore:
    """The ``page_store`` table, partitioned by each page's first fetch date, and its run index."""

    def __init__(self, spark: SparkSession, out_dir: str, index_buckets: int = BUCKETS):
        schema = f"{SCHEMAS['report_pages'].toDDL()}, first_fetched_at timestamp_ntz"
        self._table = SnapshotTable(
            spark,
            f"{out_dir}/page_store",
            schema,
            PartitionSpec("day", "first_fetched_at"),
        )
        self._index = RunIndex(spark, f"{out_dir}/page_store_index", index_buckets)
        self._indexed = {"index_buckets": index_buckets}

    def load(self, pages: DataFrame) -> None:
        """Upsert captures. Loads are idempotent and may arrive out of order.

        Affected partitions are identified from the key columns, so a load with no changes rewrites nothing. Existing
        keys are read only from the partitions indexed for the incoming runs, and page markup is shuffled once.
        """
        table = self._table
        index = self._index
        captures = pages.withColumn("first_fetched_at", F.col("fetched_at"))
        if table.dates and (
            index.is_empty or not self._indexed.items() <= table.notes.items()
        ):
            index.add(table.read(), "first_fetched_at")
            table.annotate(self._indexed)
        partition_timestamps = F.explode(
            F.array_compact(F.array("old_first_fetched_at", "first_fetched_at"))
        )
        with scratch_tables(table.spark) as materialize:
            diff_df = materialize(
                compare_captures(
                    captures, table.read(table.dates and index.dates_of(pages))
                )
            )
            if days := table.dates_of(
                diff_df.filter("changes").select(
                    partition_timestamps.alias("first_fetched_at")
                )
            ):
                index.add(diff_df.filter("changes"), "first_fetched_at")
                merged_df = keep_latest_captures(table.read(days).unionByName(captures))
                other_partitions_df = diff_df.filter(~table.folders.holds(days))
                table.replace(
                    days,
                    merged_df.join(other_partitions_df, PAGE_KEY, "left_anti"),
                    self._indexed,
                    rebalance=False,
                )

    def free_space(self, grace_period: timedelta = READER_GRACE_PERIOD) -> list[str]:
        """Apply ``cleanup.free_space`` to the store."""
        return free_space(self._table.path, [self._table], grace_period)

    def read(self) -> DataFrame:
        """Return the latest capture for each run and URL, with its first fetch timestamp."""
        return self._table.read()
