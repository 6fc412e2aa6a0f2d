"""Source tables used to build reports."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.operators.sieve import apply_bloom_filter
from pricedesk.operators.skew import is_broadcastable
from pricedesk.sources.tables import read_table


@dataclass(frozen=True)
class Archive:
    """All report inputs except the runs table.

    ``folder`` is the tables' root directory, and ``find_dates`` is an index lookup from runs to their fetch dates.
    """

    feeds: DataFrame
    markers: DataFrame
    pages: DataFrame
    workbooks: DataFrame
    folder: str | None = None
    find_dates: Callable[[DataFrame], list[date]] | None = None

    def of_runs(
        self, runs: DataFrame, id_range: tuple[int, int] | None = None
    ) -> Archive:
        """Filter pages and workbooks to ``runs``, so that a job processing a few runs does not parse the whole archive.

        A fetcher may record a date that differs from its run's, so the dates are looked up first, in the index if
        available or else in the two key columns. The dates prune partitions and the id range prunes row groups.
        Documents are never shuffled: if there are too many ids to broadcast, a Bloom filter is used, which may keep
        a few fetches from other runs. Pass the minimum and maximum id as ``id_range`` to avoid a scan of ``runs``.
        """
        run_ids = runs.select("run_id")
        in_range = F.col("run_id").between(
            *(id_range or run_ids.agg(F.min("run_id"), F.max("run_id")).first())
        )
        if self.find_dates:
            dates = self.find_dates(run_ids)
        else:
            fetch_keys = self.pages.select("run_id", "run_date").union(
                self.workbooks.select("run_id", "run_date")
            )
            dates = (
                fetch_keys.filter(in_range)
                .join(run_ids, "run_id", "left_semi")
                .agg(F.collect_set("run_date"))
                .first()[0]
            )

        def filter_to_runs(fetches: DataFrame) -> DataFrame:
            candidates = fetches.filter(in_range & F.col("run_date").isin(dates))
            return (
                candidates.join(run_ids, "run_id", "left_semi")
                if is_broadcastable(run_ids)
                else apply_bloom_filter(candidates, run_ids, "run_id")
            )

        return replace(
            self,
            pages=filter_to_runs(self.pages),
            workbooks=filter_to_runs(self.workbooks),
        )


def read_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Read the archive from a directory of input tables."""
    return Archive(
        read_table(spark, data_dir, "feeds"),
        read_table(spark, data_dir, "markers"),
        read_table(spark, data_dir, "report_pages"),
        read_table(spark, data_dir, "workbooks"),
        data_dir,
    )


def read_page_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the runs, feeds and pages tables. Only the weekly price requires additional inputs."""
    return (
        read_table(spark, data_dir, "runs"),
        read_table(spark, data_dir, "feeds"),
        read_table(spark, data_dir, "report_pages"),
    )
