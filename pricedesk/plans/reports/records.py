"""Jobs that gate runs for publication, ingest sent reports and apply the archive retention policy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators.gating import validate_runs
from pricedesk.operators.retention import PAGE, WORKBOOK, assign_retention_actions
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sinks.captures import CaptureStore
from pricedesk.sinks.gate import RunVerdictStore
from pricedesk.sinks.loaded_files import FileIngestionTable
from pricedesk.sources.archive import read_page_inputs
from pricedesk.sources.mailbox import MAIL_FILES
from pricedesk.sources.tables import read_table
from pricedesk.workspace import materialize, new_scratch_path


def gate_failed_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Block runs that failed entirely, release each day's latest valid run, and queue the days that have none."""
    verdict_store = RunVerdictStore(spark, out_dir or new_scratch_path(spark, "gate"))
    verdict_store.admit(validate_runs(*read_page_inputs(spark, data_dir), rules))
    return verdict_store.verdicts.read().drop("launched_at")


def load_report_mailbox(
    spark: SparkSession, files_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load past report emails into a table of sent prices, and quarantine unusable emails.

    Only new or modified files are read. Reloading an email, even from another directory, replaces its existing rows.
    """
    mail_table = FileIngestionTable(
        spark,
        out_dir or new_scratch_path(spark, "mailbox"),
        "mailed_prices",
        MAIL_FILES,
    )
    mail_table.load(files_dir)
    return mail_table.rows()


def prune_capture_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = datetime(2024, 3, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Copy pages and workbooks into a store, and remove those older than ``cutoff`` that no report depends on.

    Returns every item with its retention action, including items removed by earlier executions. The input is not
    modified. Files containing removed items are deleted if this application wrote them, and are otherwise listed
    in ``_deletable.txt``.
    """
    store = CaptureStore(spark, store_dir or new_scratch_path(spark, "captures"))
    runs, feeds, pages = read_page_inputs(spark, data_dir)
    store.add(PAGE, pages)
    store.add(WORKBOOK, read_table(spark, data_dir, "workbooks"))
    items = materialize(
        assign_retention_actions(
            runs,
            feeds,
            store.table(PAGE).read(),
            store.table(WORKBOOK).read(),
            cutoff,
            rules,
        )
    )
    store.remove(items.filter("action = 'expired'"))
    store.free_space()
    return (
        items.filter("action != 'expired'")
        .unionByName(store.log.read())
        .drop("fetched_at")
    )
