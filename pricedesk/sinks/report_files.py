"""Write reports as workbook files: ``run_date=<date>/prices_<feed_id>_<yyyyMMdd>.xlsx``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.functions.dates import format_date_key
from pricedesk.operators.presentation import workbook_cells
from pricedesk.sinks.files import write_files
from pricedesk.sinks.xlsx import pack_workbooks
from pricedesk.sources.files import FileKind, folder_key, path_key
from pricedesk.sources.xlsx import scan_all_sheets
from pricedesk.workspace import get_task_count


def with_workbook(reports: DataFrame) -> DataFrame:
    """Replace ``lines`` and ``sources`` from ``aggregate_reports`` with the workbook's ``file_name`` and ``content``.

    Serialization costs far more per byte than Spark assumes, so the rows are repartitioned across all tasks first.
    """
    num_tasks = get_task_count(reports.sparkSession)
    file_name = F.format_string(
        "prices_%d_%s.xlsx", "feed_id", format_date_key(F.col("run_date"))
    )
    cells_df = reports.repartition(num_tasks, "run_id").withColumns(
        {"file_name": file_name, "cells": workbook_cells()}
    )
    return pack_workbooks(cells_df.drop("lines", "sources"))


def write_report_workbooks(reports: DataFrame, output_dir: str) -> int:
    """Write ``aggregate_reports`` rows (at most one per feed and day) as workbooks, overwriting existing files."""
    path = F.format_string(
        "run_date=%s/%s", F.col("run_date").cast("string"), "file_name"
    )
    return write_files(with_workbook(reports).withColumn("path", path), output_dir)


def _identify_report_files(files: DataFrame) -> DataFrame:
    feed_id = path_key("/prices_([^/_]*)_[^/]*", "bigint").alias("feed_id")
    return files.select("*", feed_id, folder_key("run_date", "date"))


# Reads stored reports back as one row per non-empty cell, with a text or numeric value.
REPORT_FILES = FileKind(
    extension="xlsx",
    key=("feed_id", "run_date"),
    facts="feed_id bigint, run_date date",
    schema="feed_id bigint, run_date date, sheet string, row_idx int, col_idx int, text string, number double",
    identify=_identify_report_files,
    unpack=lambda files: scan_all_sheets(
        files.select("feed_id", "run_date", "content")
    ),
)
