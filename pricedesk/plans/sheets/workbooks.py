"""Jobs that ingest and parse downloaded workbook files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.operators import sheet_history
from pricedesk.operators.latest import get_latest_records
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sinks.loaded_files import FileIngestionTable
from pricedesk.sinks.tables import write_table
from pricedesk.sources.files import WORKBOOK_FILES
from pricedesk.sources.tables import read_table
from pricedesk.workspace import new_scratch_path


def scan_workbook_files(
    spark: SparkSession,
    files_dir: str,
    out_dir: str | None = None,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Ingest a directory tree of downloads into a table, quarantining invalid workbooks with a reason.

    Files are listed and read on the executors, and later executions read only new or modified files. Only run date
    directories from ``first`` to ``last`` are scanned, but the result covers everything ingested so far.
    """
    downloads = FileIngestionTable(
        spark,
        out_dir or new_scratch_path(spark, "workbooks"),
        "loaded_workbooks",
        WORKBOOK_FILES,
    )
    downloads.load(files_dir, first=first, last=last)
    files = downloads.files().withColumn("readable", F.col("reason").isNull())
    latest_files = get_latest_records(
        files, WORKBOOK_FILES.key, ("modified_at", "path")
    )
    return latest_files.select(
        "download_id",
        "run_date",
        "n_bytes",
        "sha256",
        "readable",
        "n_sheets",
        "first_sheet",
    )


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells and their positions from the first worksheet of each downloaded workbook."""
    return sheet_history.extract_workbook_cells(
        read_table(spark, data_dir, "workbooks")
    )


def weekly_spot_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge each feed's overlapping workbooks into one weekly spot series, keeping the latest values, and write it."""
    series = sheet_history.build_weekly_spot_history(
        read_table(spark, data_dir, "workbooks"), rules
    )
    return write_table(
        series, f"{out_dir or new_scratch_path(spark, 'workbooks')}/weekly_spot_history"
    )
