"""Streaming jobs that monitor fetch volume, failures, sessions and missing workbook downloads."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricedesk.functions.dates import hour_start, seconds_interval, time_bucket
from pricedesk.functions.entities import with_decoded_columns
from pricedesk.functions.links import absolute_url, attachment_links, first_link
from pricedesk.operators.pages import LISTING, REPORT, fetch_failed, with_site_root
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sinks.snapshots import PartitionSpec
from pricedesk.sources.tables import read_stream, read_table
from pricedesk.streaming.job import BY_FETCH_DAY, CaptureAggregationJob, StreamJob
from pricedesk.workspace import scratch_tables

# An inactivity gap longer than this ends a fetch session.
SESSION_GAP_SECONDS = 300
# Maximum delay between a page fetch and its matching workbook download. Must not exceed one day.
ATTACHMENT_WAIT_SECONDS = 600


def stream_fetch_health(spark: SparkSession, inbox_dir: str, out_dir: str) -> DataFrame:
    """Count incoming captures, failures and bytes per hour and role."""
    return FetchHealth(spark, out_dir).drain(
        read_stream(spark, inbox_dir, "report_pages")
    )


def stream_fetch_sessions(
    spark: SparkSession, inbox_dir: str, out_dir: str
) -> DataFrame:
    """Sessionize each feed's fetches to reveal retry storms and overlapping runs against the same site."""
    return FetchSessions(spark, out_dir).drain(
        read_stream(spark, inbox_dir, "report_pages")
    )


def stream_attachment_pairs(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join the weekly page and download streams to identify pages whose workbook was not downloaded in time."""
    pages = read_stream(spark, inbox_dir, "report_pages")
    downloads = read_stream(spark, inbox_dir, "workbooks").drop("content")
    job = AttachmentPairs(spark, out_dir, read_table(spark, data_dir, "feeds"), rules)
    return job.drain(pages.unionByName(downloads, allowMissingColumns=True))


class FetchHealth(CaptureAggregationJob):
    """Incrementally aggregate each batch's new captures into hourly totals."""

    name = "fetch_health"
    _KEY = ("hour_start", "role")
    _SCHEMA = "hour_start timestamp_ntz, role string, n_captures bigint, n_failed bigint, n_bytes bigint"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.totals = self.table(
            "hourly_counts",
            self._SCHEMA,
            PartitionSpec("month", "hour_start", monthly=True),
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        return pages.select(
            "capture_id",
            "fetched_at",
            hour_start(F.col("fetched_at")).alias("hour_start"),
            "role",
            F.lit(1).alias("n_captures"),
            fetch_failed().cast("int").alias("n_failed"),
            F.coalesce(F.octet_length("html"), F.lit(0)).alias("n_bytes"),
        )

    def add(self, captures: DataFrame, notes: Mapping[str, int]) -> None:
        self.totals.upsert(
            captures.drop("capture_id", "fetched_at"), self._KEY, self._combine, notes
        )

    def _combine(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._KEY).agg(
            *(F.sum(name).alias(name) for name in counts.drop(*self._KEY).columns)
        )


class FetchSessions(CaptureAggregationJob):
    """Treat each new capture as a zero-length session and merge it with stored sessions within the session gap.

    Sessions are partitioned by end date, and the table metadata tracks the most day boundaries any session has crossed.
    This bounds the partitions that can hold a session affected by a capture. Only feeds in the batch are merged.
    """

    name = "fetch_sessions"
    _COUNTS = ("n_captures", "n_attempts", "n_failed")
    _SCHEMA = (
        "feed_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "n_captures bigint, n_attempts bigint, n_failed bigint"
    )

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.totals = self.table(
            "sessions", self._SCHEMA, PartitionSpec("day", "ended_at")
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        return pages.select(
            "capture_id",
            "fetched_at",
            "feed_id",
            F.lit(1).alias("n_captures"),
            (F.col("role") == LISTING).cast("int").alias("n_attempts"),
            fetch_failed().cast("int").alias("n_failed"),
        )

    def add(self, captures: DataFrame, notes: Mapping[str, int]) -> None:
        ts = F.col("fetched_at")
        gap = seconds_interval(SESSION_GAP_SECONDS)
        affected_days = self.totals.dates_of(
            captures.select(F.explode(F.array(ts - gap, ts + gap)).alias("ended_at"))
        )
        if not affected_days:
            return
        max_span_days = self.totals.notes.get("most_midnights", 0)
        days = {
            day + timedelta(days=offset)
            for day in affected_days
            for offset in range(max_span_days + 1)
        }
        existing = self.totals.read(days)
        feeds = captures.select("feed_id").distinct()
        incoming = captures.select(
            "feed_id", ts.alias("started_at"), ts.alias("ended_at"), *self._COUNTS
        )
        with scratch_tables(self.spark) as materialize:
            merged = materialize(
                self._merge(
                    existing.join(feeds, "feed_id", "left_semi").unionByName(incoming)
                ).drop("session")
            )
            max_span_days = max(
                max_span_days,
                merged.agg(F.max(F.datediff("ended_at", "started_at"))).first()[0],
            )
            sessions = existing.join(feeds, "feed_id", "left_anti").unionByName(merged)
            self.totals.replace(
                days, sessions, {**notes, "most_midnights": max_span_days}
            )

    def _merge(self, sessions: DataFrame) -> DataFrame:
        # Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating them reduces
        # the window input to a few hundred rows per day, even for the busiest feed.
        aggregations = [
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in self._COUNTS),
        ]
        bucket = time_bucket(F.col("started_at"), SESSION_GAP_SECONDS).alias("slot")
        feed_window = Window.partitionBy("feed_id").orderBy("started_at")
        previous_max_end = F.max("ended_at").over(
            feed_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.groupBy("feed_id", bucket)
            .agg(*aggregations)
            .withColumn(
                "opens",
                F.col("started_at")
                > previous_max_end + seconds_interval(SESSION_GAP_SECONDS),
            )
            .withColumn("session", F.count_if("opens").over(feed_window))
            .groupBy("feed_id", "session")
            .agg(*aggregations)
        )


class AttachmentPairs(StreamJob):
    """Upsert each batch's page and download rows into a state table, and recompute matches for the affected days."""

    name = "attachment_pairs"
    _FETCHES = "capture_id bigint, download_id bigint, run_id bigint, url string, status int, fetched_at timestamp_ntz"
    _MATCHES = (
        "capture_id bigint, download_id bigint, run_id bigint, attachment_url string, http_status int, "
        "fetched_at timestamp_ntz"
    )

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        feeds: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, out_dir)
        self.feeds, self.rules = feeds, rules
        self.fetches = self.table("fetches", self._FETCHES, BY_FETCH_DAY)
        self.matches = self.table("matches", self._MATCHES, BY_FETCH_DAY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        columns = self.fetches.schema.names
        with scratch_tables(self.spark) as materialize:
            incoming = materialize(self._with_file_url(batch).select(*columns))
            days = self.fetches.upsert(incoming, columns, lambda df: df.distinct())

        # A download just after midnight can match a page fetched on the previous day.
        page_days = days | {day - timedelta(days=1) for day in days}
        fetches = self.fetches.read(
            page_days | {day + timedelta(days=1) for day in days}
        )
        self.matches.replace(
            page_days,
            self._match(fetches.filter(BY_FETCH_DAY.holds(page_days)), fetches),
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop("fetched_at")

    def _with_file_url(self, batch: DataFrame) -> DataFrame:
        """Return the downloads and the reports that link to a workbook, with ``url`` set to the workbook's URL."""
        is_download = F.col("download_id").isNotNull()
        href = first_link(attachment_links("html", self.rules)).href
        fetches = with_decoded_columns(
            batch.filter(is_download | (F.col("role") == REPORT)), href=href
        )
        url = F.when(is_download, F.col("url")).otherwise(
            absolute_url(F.col("href"), F.col("site_root"))
        )
        return (
            with_site_root(fetches, self.feeds)
            .withColumn("url", url)
            .dropna(subset="url")
        )

    @staticmethod
    def _match(page_side: DataFrame, download_side: DataFrame) -> DataFrame:
        # A time bucket in the join key limits each page to nearby downloads, however often a run retried.
        bucket = time_bucket(F.col("fetched_at"), ATTACHMENT_WAIT_SECONDS)
        pages = (
            page_side.dropna(subset="capture_id")
            .withColumn("slot", bucket)
            .alias("page")
        )
        downloads = download_side.dropna(subset="download_id").withColumn(
            "slot", F.explode(F.array(bucket - 1, bucket))
        )
        page_ts = F.col("page.fetched_at")
        key_conditions = [
            F.col(f"page.{name}") == F.col(f"file.{name}")
            for name in ("run_id", "url", "slot")
        ]
        time_condition = F.col("file.fetched_at").between(
            page_ts, page_ts + seconds_interval(ATTACHMENT_WAIT_SECONDS)
        )
        return pages.join(
            downloads.alias("file"), [*key_conditions, time_condition], "left"
        ).select(
            "page.capture_id",
            "file.download_id",
            "page.run_id",
            F.col("page.url").alias("attachment_url"),
            F.col("file.status").alias("http_status"),
            "page.fetched_at",
        )
