"""Incremental jobs for a growing archive. Each execution processes only the data that arrived since the previous one."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.functions.columns import is_true
from pricedesk.operators.latest import get_latest_runs
from pricedesk.operators.pages import select_per_capture
from pricedesk.operators.readings import DAILY_TENORS
from pricedesk.plans.reports.publishing import publish_runs
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sinks.readings import ReadingStore, reader
from pricedesk.sinks.reports import ReportStore
from pricedesk.sinks.run_index import BUCKETS, FETCH_TABLES, RunIndex, with_run_index
from pricedesk.sinks.seen_files import unseen_runs
from pricedesk.sources.archive import read_archive
from pricedesk.sources.tables import read_table
from pricedesk.workspace import new_scratch_path, scratch_tables


def index_archive_runs(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    index_buckets: int = BUCKETS,
) -> DataFrame:
    """Update the run-to-date index and return the date range and date count of each run's fetches.

    Jobs that share the same ``index_dir`` use it for partition pruning. A run with multiple dates has fetches that
    were recorded on a day other than its run date.
    """
    index = RunIndex(
        spark, index_dir or new_scratch_path(spark, "run-index"), index_buckets
    )
    index.cover(data_dir)
    date_aggs = (
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count_distinct("day").alias("n_dates"),
    )
    return index.pairs().groupBy("run_id").agg(*date_aggs)


def store_archive_readings(
    spark: SparkSession,
    data_dir: str,
    readings_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Parse pages and workbooks that have no stored reading yet, and return the stored reading for each capture.

    Running this as fetches arrive lets jobs that share its ``readings_dir`` skip parsing at report time.
    Captures with an unknown role are not parsed.
    """
    store = ReadingStore(readings_dir or new_scratch_path(spark, "readings"))
    index_readings, report_readings, _ = store.read(
        read_archive(spark, data_dir), rules
    )
    href_cols = ("daily_href", "weekly_href", "monthly_href", "attachment_href")
    mean_cols = (
        F.get("means", tenor).alias(f"m{tenor}") for tenor in range(DAILY_TENORS)
    )
    pages = index_readings.unionByName(
        report_readings, allowMissingColumns=True
    ).withColumn("malformed", is_true(F.col("malformed")))
    return select_per_capture(
        pages, "run_id", *href_cols, "date_text", *mean_cols, "malformed", "cents"
    )


def refresh_published_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    readings_dir: str | None = None,
    index_dir: str | None = None,
    index_buckets: int = BUCKETS,
    grace_seconds: int = 3600,
) -> DataFrame:
    """Publish reports for new runs, and republish runs that received pages or workbooks since the last execution.

    The resulting tables match those of ``write_report_tables``, whether a run's fetches arrive before it, with it
    or days later. Only the key columns of new files and the date partitions of their runs are read from the archive.
    Changing rules, feeds or markers triggers no reprocessing; run ``write_report_tables`` with the same ``out_dir``
    to backfill all runs.
    """
    store = ReportStore(spark, out_dir or new_scratch_path(spark, "reports"))
    unseen_runs_context = unseen_runs(
        spark, data_dir, ("runs", *FETCH_TABLES), f"{store.folder}/seen_files"
    )
    with unseen_runs_context as incoming_df, scratch_tables(spark) as materialize:
        if incoming_df is not None:
            index_dir = index_dir or f"{store.folder}/run_index"
            archive = with_run_index(
                read_archive(spark, data_dir), index_dir, index_buckets
            )
            affected_run_ids = incoming_df.select("run_id").distinct()
            runs = materialize(
                get_latest_runs(
                    read_table(spark, data_dir, "runs").join(
                        affected_run_ids, "run_id", "left_semi"
                    )
                )
            )
            publish_runs(
                store, runs, archive.of_runs(runs), rules, reader(readings_dir)
            )
    store.free_space(timedelta(seconds=grace_seconds))
    return store.summary_with_sources()
