"""Captured file types and helpers for extracting keys from their paths."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.sources.file_tree import list_files, with_content
from pricedesk.sources.xlsx import inspect_files
from pricedesk.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FileKind:
    """A spec for parsing files with ``extension`` into rows of ``schema``, which includes ``key`` and run_date.

    ``identify`` adds path-derived columns, including the key, to a file listing. The optional ``inspect`` adds
    content-derived columns and a rejection ``reason`` for invalid files. Together they supply the columns of
    ``facts``, the per-file metadata schema. ``unpack`` then parses the valid files into rows, which are written
    without a shuffle if ``bulky`` is set.
    """

    extension: str
    key: tuple[str, ...]
    facts: str
    schema: str
    identify: Transform
    unpack: Transform = lambda files: files
    inspect: Transform | None = None
    bulky: bool = True


def scan_files(spark: SparkSession, root: str, extension: str) -> DataFrame:
    """Recursively read the path, size, modification time and content of files with ``extension`` under ``root``."""
    return with_content(list_files(spark, root, extension, materialize), root)


def try_path_key(suffix_pattern: str, data_type: str) -> Column:
    """Extract and cast the first group of a regex anchored at the end of the path; null if the match or cast fails."""
    return F.get(
        F.regexp_extract_all("path", F.lit(rf"{suffix_pattern}\z"), 1), 0
    ).try_cast(data_type)


def path_key(suffix_pattern: str, data_type: str) -> Column:
    """Like ``try_path_key``, but fail the job if a path does not match the expected layout."""
    return F.coalesce(
        try_path_key(suffix_pattern, data_type),
        F.raise_error(F.concat(F.lit("unexpected path: "), "path")),
    )


def folder_key(name: str, data_type: str) -> Column:
    """Extract the partition value from the innermost ``name=value`` directory in the file's path."""
    return path_key(rf"\A.*/{name}=([^/]*)/.*", data_type).alias(name)


def is_outside_date_range(start_date: date, end_date: date) -> Column:
    """Return true if the path ends in a ``run_date=<date>`` outside the inclusive range, otherwise null or false."""
    return ~try_path_key("/run_date=([^/]*)", "date").between(
        str(start_date), str(end_date)
    )


def _identify_pages(files: DataFrame) -> DataFrame:
    # The role is percent-encoded in the directory name. Escape plus signs so they are not decoded as spaces.
    role = F.url_decode(
        F.replace(folder_key("role", "string"), F.lit("+"), F.lit("%2B"))
    ).alias("role")
    capture_id = path_key("/([^/]*)[.]html", "bigint").alias("capture_id")
    return files.select("*", capture_id, folder_key("run_date", "date"), role)


def _identify_workbooks(files: DataFrame) -> DataFrame:
    return files.select(
        "*",
        path_key("/([^/]*)[.]xlsx", "bigint").alias("download_id"),
        folder_key("run_date", "date"),
    )


def _inspect_workbooks(files: DataFrame) -> DataFrame:
    reason = F.when(F.col("problem").isNotNull(), "unreadable_workbook")
    return inspect_files(files).withColumns(
        {"sha256": F.sha2("content", 256), "reason": reason}
    )


# ``run_date=<date>/role=<role>/<capture_id>.html``: one row per file, with its unmodified UTF-8 content.
PAGE_FILES = FileKind(
    extension="html",
    key=("capture_id",),
    facts="capture_id bigint, run_date date",
    schema="capture_id bigint, run_date date, role string, n_bytes bigint, html string",
    identify=_identify_pages,
    unpack=lambda files: files.withColumns(
        {"n_bytes": F.length("content"), "html": F.col("content").cast("string")}
    ),
)

_WORKBOOK_METADATA_SCHEMA = (
    "download_id bigint, run_date date, sha256 string, n_sheets int, first_sheet string"
)
# ``run_date=<date>/<download_id>.xlsx``: one row per readable workbook, with its binary content.
WORKBOOK_FILES = FileKind(
    extension="xlsx",
    key=("download_id",),
    facts=f"{_WORKBOOK_METADATA_SCHEMA}, problem string",
    schema=f"{_WORKBOOK_METADATA_SCHEMA}, content binary",
    identify=_identify_workbooks,
    inspect=_inspect_workbooks,
)
