"""Streaming jobs that build reports and quotes from incoming runs and pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.functions.calendars import month_start
from pricedesk.functions.dates import find_date
from pricedesk.functions.entities import with_decoded_columns
from pricedesk.functions.links import absolute_url
from pricedesk.functions.markup import link_href, page_links
from pricedesk.functions.text import contains_ignore_case
from pricedesk.operators.discovery import DAILY, MONTHLY, WEEKLY
from pricedesk.operators.latest import (
    CAPTURE_ORDER,
    get_latest_records,
    get_latest_runs,
)
from pricedesk.operators.pages import (
    LISTING,
    REPORT,
    SEARCH,
    filter_ok_status,
    filter_by_role,
    select_per_capture,
    with_site_root,
    with_text,
)
from pricedesk.operators.readings import (
    DAILY_TENORS,
    ArchiveParser,
    read_everything,
    with_daily_means,
)
from pricedesk.operators.summary import build_reports
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sinks.readings import reader
from pricedesk.sinks.reports import ReportStore
from pricedesk.sinks.run_index import BUCKETS, with_run_index
from pricedesk.sinks.snapshots import PartitionSpec, SnapshotTable
from pricedesk.sources.archive import Archive, read_archive
from pricedesk.sources.tables import read_stream, read_table
from pricedesk.streaming.job import CaptureAggregationJob, StreamJob
from pricedesk.workspace import scratch_tables


def incremental_summary(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    readings_dir: str | None = None,
    index_dir: str | None = None,
    index_buckets: int = BUCKETS,
) -> DataFrame:
    """Build reports for newly launched runs, keeping one current report per feed and day."""
    archive = read_archive(spark, data_dir)
    job = IncrementalSummary(
        spark, out_dir, archive, rules, reader(readings_dir), index_dir, index_buckets
    )
    return job.drain(read_stream(spark, inbox_dir, "runs"))


def stream_daily_quotes(
    spark: SparkSession, inbox_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract daily quotes from incoming pages, keeping the latest valid version per feed and report date."""
    return DailyQuotes(spark, out_dir, rules).drain(
        read_stream(spark, inbox_dir, "report_pages")
    )


def stream_report_catalog(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain a catalog of every report link found, with first-seen and last-seen timestamps."""
    job = ReportCatalog(spark, out_dir, read_table(spark, data_dir, "feeds"), rules)
    return job.drain(read_stream(spark, inbox_dir, "report_pages"))


class IncrementalSummary(StreamJob):
    """Build reports for each batch of runs from only its own captures, and publish them like any other rerun.

    A persisted index maps runs to the dates of their captures. The first batch after the job starts updates the
    index with the files added to the archive since the previous start.
    """

    name = "current_reports"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        archive: Archive,
        rules: Rules = DEFAULT_RULES,
        read: ArchiveParser = read_everything,
        index_dir: str | None = None,
        index_buckets: int = BUCKETS,
    ):
        super().__init__(spark, out_dir)
        self.archive = archive
        self.rules = rules
        self.read = read
        self.index_dir = index_dir or f"{self.folder}/run_index"
        self.index_buckets = index_buckets
        self.store = ReportStore(spark, self.folder)

    @cached_property
    def indexed(self) -> Archive:
        """The archive with this job's run index attached."""
        return with_run_index(self.archive, self.index_dir, self.index_buckets)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark) as materialize:
            runs_df = materialize(get_latest_runs(batch_df))
            reports_df = materialize(
                build_reports(
                    runs_df, self.indexed.of_runs(runs_df), self.rules, self.read
                )
            )
            self.store.publish(reports_df, self.archive.markers)

    def result(self) -> DataFrame:
        return self.store.summary()

    def tables(self) -> list[SnapshotTable]:
        return self.store.tables()


class DailyQuotes(StreamJob):
    """Upsert daily quotes, keeping the latest capture per key so that replaying a row or batch is idempotent."""

    name = "daily_quotes"
    _KEY = ("feed_id", "report_date")
    _SCHEMA = "feed_id bigint, report_date date, fetched_at timestamp_ntz, capture_id bigint, m0 double, m1 double, m2 double"

    def __init__(self, spark: SparkSession, out_dir: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, out_dir)
        self.rules = rules
        self.quotes = self.table(
            "quotes", self._SCHEMA, PartitionSpec("day", "report_date")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_df = with_daily_means(
            with_text(filter_ok_status(filter_by_role(batch_df, REPORT))), self.rules
        )
        is_valid = (F.array_size("means") > 0) & ~F.col("malformed")
        report_date = F.when(is_valid, find_date("text")).alias("report_date")
        valid_df = select_per_capture(
            reports_df, "feed_id", "fetched_at", "means", report_date
        ).dropna(subset="report_date")
        mean_columns = (
            F.get("means", tenor).alias(f"m{tenor}") for tenor in range(DAILY_TENORS)
        )
        with scratch_tables(self.spark) as materialize:
            quotes_df = materialize(
                valid_df.select(*self._KEY, *CAPTURE_ORDER, *mean_columns)
            )
            self.quotes.upsert(
                quotes_df,
                self._KEY,
                lambda df: get_latest_records(df, self._KEY, CAPTURE_ORDER),
            )

    def result(self) -> DataFrame:
        return self.quotes.read().drop("fetched_at")


class ReportCatalog(CaptureAggregationJob):
    """Maintain monthly partial aggregates for each report link, and merge them on read.

    A batch therefore reads only the month partitions of its own captures and never scans the others for its URLs.
    """

    name = "report_catalog"
    _KEY = ("feed_id", "cadence", "url")
    _SCHEMA = (
        "feed_id bigint, cadence string, url string, first_seen timestamp_ntz, last_seen timestamp_ntz, "
        "n_captures bigint, month date"
    )

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        feeds: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, out_dir)
        self.feeds = feeds
        self.titles = {
            DAILY: rules.daily_title,
            WEEKLY: rules.weekly_title,
            MONTHLY: rules.monthly_title,
        }
        self.totals = self.table(
            "catalog", self._SCHEMA, PartitionSpec("month", "month")
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        report_links = F.filter(
            F.transform(page_links("html"), self._offer),
            lambda report_link: report_link.cadence.isNotNull()
            & (report_link.href != ""),
        )
        links_df = with_decoded_columns(
            filter_by_role(pages, LISTING, SEARCH), offers=report_links
        )
        return with_site_root(
            links_df.select("capture_id", "fetched_at", "feed_id", "offers"), self.feeds
        )

    def add(self, captures_df: DataFrame, notes: Mapping[str, int]) -> None:
        monthly_stats_df = (
            captures_df.select(
                "capture_id", "fetched_at", "feed_id", "site_root", F.inline("offers")
            )
            .withColumn("url", absolute_url(F.col("href"), F.col("site_root")))
            .groupBy(
                *self._KEY, month_start(F.col("fetched_at").cast("date")).alias("month")
            )
            .agg(
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
                F.count_distinct("capture_id").alias("n_captures"),
            )
        )
        keys = [*self._KEY, "month"]
        with scratch_tables(self.spark) as materialize:
            self.totals.upsert(
                materialize(monthly_stats_df),
                keys,
                lambda entries: self._combine(entries, keys),
                notes,
            )

    def result(self) -> DataFrame:
        return self._combine(self.totals.read(), self._KEY)

    def _offer(self, link: Column) -> Column:
        matches = (
            F.when(contains_ignore_case(link.text, title), cadence)
            for cadence, title in self.titles.items()
        )
        return F.struct(
            F.coalesce(*matches).alias("cadence"), link_href(link.element).alias("href")
        )

    @staticmethod
    def _combine(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
        return entries.groupBy(*keys).agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_captures").alias("n_captures"),
        )
