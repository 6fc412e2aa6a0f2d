"""A persistent index that maps each run to the date partitions containing its rows.

Run ids are not necessarily chronological, and a fetcher may record a date that differs from its run's. Without an
index, a job processing a few runs would have to scan a whole table's keys to find which partitions to read.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricedesk.sinks.growing import AppendOnlyTable
from pricedesk.sinks.seen_files import unseen_runs
from pricedesk.sources.archive import Archive

BUCKETS = 32
FETCH_TABLES = ("report_pages", "workbooks")
_INDEX_SCHEMA = StructType().add("run_id", "long").add("day", "date")


class RunIndex:
    """An index of (run_id, day) pairs, hashed by run_id into ``buckets`` partitions and sorted by run_id in each file.

    A duplicate or stale entry costs at most an unnecessary partition read. The index is therefore append-only, and
    entries can safely be written before the rows they reference.
    """

    def __init__(self, spark: SparkSession, index_dir: str, buckets: int = BUCKETS):
        self.folder = f"{index_dir}/buckets={buckets}"
        self._buckets = buckets
        self._pairs = AppendOnlyTable(
            spark, f"{self.folder}/runs", _INDEX_SCHEMA, ["run_id"]
        )
        self._bucket = F.pmod(
            F.xxhash64(F.col("run_id").cast("bigint")), F.lit(buckets)
        )

    @property
    def is_empty(self) -> bool:
        """Whether the index has no entries."""
        return self._pairs.is_empty

    def add(self, df: DataFrame, date_column: str) -> None:
        """Append the distinct (run_id, day) pairs in ``df``, taking the day from a date or timestamp column."""
        pairs = df.select(
            "run_id", F.col(date_column).cast("date").alias("day")
        ).distinct()
        self._pairs.append(self._pairs.arranged(pairs.withColumn("part", self._bucket)))

    def cover(self, data_dir: str) -> None:
        """Incrementally index the runs in an archive's unprocessed page and workbook files."""
        with unseen_runs(
            self._pairs.spark, data_dir, FETCH_TABLES, f"{self.folder}/files"
        ) as fetches:
            # Another job may have indexed some files since the index was opened.
            self._pairs.refresh()
            if fetches is not None:
                self.add(fetches, "run_date")

    def pairs(self) -> DataFrame:
        """Return the (run_id, day) pairs for all runs."""
        return self._pairs.read(range(self._buckets))

    def pairs_of(self, runs: DataFrame) -> DataFrame:
        """Return the pairs for ``runs``, pruning partitions by bucket and row groups by run_id range."""
        buckets, min_id, max_id = runs.agg(
            F.collect_set(self._bucket), F.min("run_id"), F.max("run_id")
        ).first()
        candidates = self._pairs.read(buckets).filter(
            F.col("run_id").between(min_id, max_id)
        )
        return candidates.join(runs.select("run_id").distinct(), "run_id", "left_semi")

    def dates_of(self, runs: DataFrame) -> list[date]:
        """Return the distinct dates indexed for ``runs``."""
        return self.pairs_of(runs).agg(F.collect_set("day")).first()[0]


def with_run_index(archive: Archive, index_dir: str, buckets: int = BUCKETS) -> Archive:
    """Update the index in ``index_dir`` and return an archive whose ``of_runs`` uses it.

    An archive that is not file-backed is returned unchanged.
    """
    if archive.folder is None:
        return archive
    index = RunIndex(archive.pages.sparkSession, index_dir, buckets)
    index.cover(archive.folder)
    return replace(archive, find_dates=index.dates_of)
