"""Ingestion jobs that read captured pages from files, validate them and load them into the page store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.operators.intake import ACCEPTED, judge_captures, split_by_time_range
from pricedesk.sinks.loaded_files import FileIngestionTable
from pricedesk.sinks.pages import PageStore
from pricedesk.sinks.tables import write_with_quarantine
from pricedesk.sources.files import PAGE_FILES
from pricedesk.sources.tables import read_table
from pricedesk.workspace import new_scratch_path


def scan_report_pages(
    spark: SparkSession,
    files_dir: str,
    out_dir: str | None = None,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Incrementally load a directory tree of captured HTML files into a page table partitioned by run date.

    Files are listed and read on the executors, and reruns read only new or modified files. Only directories for
    run dates from ``first`` to ``last`` are scanned, but the result includes everything loaded so far.
    """
    page_table = FileIngestionTable(
        spark, out_dir or new_scratch_path(spark, "pages"), "loaded_pages", PAGE_FILES
    )
    page_table.load(files_dir, first=first, last=last)
    return page_table.rows()


def validate_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate captures against their runs, write the valid ones, and quarantine the rest with a reason."""
    validated = judge_captures(
        read_table(spark, data_dir, "report_pages"), read_table(spark, data_dir, "runs")
    )
    stored = write_with_quarantine(
        validated,
        F.col("verdict") == ACCEPTED,
        f"{out_dir or new_scratch_path(spark, 'pages')}/captures",
    )
    return stored.select("capture_id", "run_id", "copies", "verdict")


def upsert_latest_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert captures into the page store, keyed by run and URL, and return metadata for all stored captures.

    The input is split into ``loads`` batches by fetch time. Each batch is committed separately, which limits
    both the shuffle size and the work lost if the job is interrupted.
    """
    store = PageStore(spark, out_dir or new_scratch_path(spark, "pages"))
    pages = read_table(spark, data_dir, "report_pages")
    for batch in split_by_time_range(pages, "fetched_at", loads):
        store.load(batch)
    store.free_space()
    return store.read().select(
        "run_id",
        "url",
        "capture_id",
        "role",
        "status",
        "fetched_at",
        "first_fetched_at",
        F.length("html").alias("html_chars"),
    )
