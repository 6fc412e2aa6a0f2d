"""Retention policy for page captures and workbook downloads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.functions.columns import first_matching_case
from pricedesk.operators.discovery import WEEKLY, discover_reports, filter_due_links
from pricedesk.operators.latest import CAPTURE_ORDER, DOWNLOAD_ORDER, get_latest_records
from pricedesk.operators.readings import parse_index_pages, parse_report_pages
from pricedesk.operators.summary import join_linked_workbooks
from pricedesk.rules import DEFAULT_RULES, Rules

PAGE, WORKBOOK = "page", "workbook"
ITEM_KEY = ["kind", "item_id"]


def assign_retention_actions(
    runs: DataFrame,
    feeds: DataFrame,
    pages: DataFrame,
    workbooks: DataFrame,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the size and retention ``action`` of already deduplicated captures and downloads.

    An item is evidence if a report references it, else recent if fetched at or after ``cutoff``, else expired.
    """
    items = _as_items(pages, PAGE, "capture_id", "html").union(
        _as_items(workbooks, WORKBOOK, "download_id", "content")
    )
    referenced = _find_referenced_items(
        runs, feeds, pages, workbooks, rules
    ).withColumn("is_evidence", F.lit(True))
    is_recent = F.col("fetched_at") >= F.lit(str(cutoff)).cast("timestamp_ntz")
    action = first_matching_case(
        evidence=F.col("is_evidence"), recent=is_recent, expired=F.lit(True)
    )
    return items.join(referenced, ITEM_KEY, "left").select(
        *items.columns, action.alias("action")
    )


def _find_referenced_items(
    runs: DataFrame,
    feeds: DataFrame,
    pages: DataFrame,
    workbooks: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return the items read by a report of these runs.

    Failed fetches are included, because deleting one would cause an older fetch to be read instead.
    """
    index_pages = parse_index_pages(pages, rules)
    latest_index_pages = get_latest_records(
        index_pages, ["run_id", "role"], CAPTURE_ORDER
    ).join(runs, "run_id", "left_semi")
    due_links = filter_due_links(discover_reports(runs, feeds, index_pages), rules)
    reports = parse_report_pages(pages, rules)
    resolved_links = join_linked_workbooks(
        due_links, reports, feeds, workbooks.select("run_id", "url", *DOWNLOAD_ORDER)
    )
    download_id = F.when(F.col("cadence") == WEEKLY, F.col("download_id"))
    linked_items = resolved_links.select(
        F.col("capture_id").alias(PAGE), download_id.alias(WORKBOOK)
    ).unpivot([], None, *ITEM_KEY)
    return (
        linked_items.dropna()
        .union(latest_index_pages.select(F.lit(PAGE), "capture_id"))
        .distinct()
    )


def _as_items(
    fetches: DataFrame, kind: str, id_col: str, content_col: str
) -> DataFrame:
    n_bytes = (
        F.coalesce(F.octet_length(content_col), F.lit(0))
        .cast("bigint")
        .alias("n_bytes")
    )
    return fetches.select(
        F.lit(kind).alias("kind"),
        F.col(id_col).alias("item_id"),
        "run_id",
        "fetched_at",
        n_bytes,
    )
