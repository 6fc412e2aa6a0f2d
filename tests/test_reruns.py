"""Rerunning a job into the same directory loses no data, and a small batch rewrites only the affected partitions."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from pricedesk.plans.reports import reruns
from pricedesk.sinks.snapshots import SnapshotTable
from pricedesk.streaming.fetches import FetchSessions
from pricedesk.streaming.prices import PriceAlerts
from pricedesk.streaming.reports import DailyQuotes
from pricedesk.workspace import scratch_tables
from tests import builders as b
from tests.comparing import assert_rows


def rewritten_partitions(table) -> list[str]:
    return [folder.rpartition("=")[2] for folder in table.superseded_folders()]


def test_backfill_processes_runs_added_to_completed_month(spark, tables, out_dir):
    reruns.resume_backfill(spark, tables(runs=[b.run(1)]), out_dir)
    result = reruns.resume_backfill(
        spark, tables(runs=[b.run(1), b.run(2), b.run(3, date(2024, 1, 17))]), out_dir
    )
    assert_rows(
        result.select("run_date", "n_runs"), [(b.FRIDAY, 2), (date(2024, 1, 17), 1)]
    )


def test_monthly_backfill_batches_do_not_scan_full_runs_table(
    spark, tables, out_dir, monkeypatch
):
    def spy_replace(
        table: SnapshotTable, dates, rows, notes, original_replace=SnapshotTable.replace
    ) -> None:
        input_files.extend(rows.inputFiles())
        original_replace(table, dates, rows, notes)

    input_files = []
    wednesday = date(2024, 1, 17)
    march = date(2024, 3, 13)
    rows = b.union_tables(b.complete_run(b.run(7)), b.complete_run(b.run(2, wednesday)))
    rows["runs"] += [
        b.run(7),
        b.run(None, date(2024, 1, 18)),
        b.run(None, march),
        b.run(9) | {"run_date": None},
    ]
    monkeypatch.setattr(SnapshotTable, "replace", spy_replace)
    result = reruns.resume_backfill(spark, tables(**rows), out_dir).select(
        "run_date", "n_runs", "n_rows", "n_ok"
    )
    assert_rows(
        result,
        [
            (b.FRIDAY, 1, 5, 5),
            (wednesday, 1, 3, 3),
            (date(2024, 1, 18), 0, 3, 0),
            (march, 0, 3, 0),
        ],
    )
    assert input_files and not any(
        file.endswith("/runs.parquet") for file in input_files
    )


def test_reprocessing_preserves_late_changes_and_adds_new_runs(spark, tables, out_dir):
    late_rows = b.complete_run(b.run(1))
    late_rows["workbooks"][0]["fetched_at"] = b.timestamp_at(b.FRIDAY, 3601)
    for rows in (late_rows, b.union_tables(late_rows, b.complete_run(b.run(2)))):
        changes = reruns.reprocess_late_captures(spark, tables(**rows), out_dir)
        assert_rows(
            changes,
            [(1, 1, b.FRIDAY, 3, None, 313.0, None, "20240104", "missing", "ok")],
        )
    summaries = reruns.run_summaries(spark, out_dir).read()
    assert_rows(
        summaries.groupBy("run_id", "status").count(), [(1, "ok", 5), (2, "ok", 5)]
    )


def test_late_entry_rewrites_at_most_its_own_partition(spark, out_dir):
    rows = [
        b.price_entry(n, date(2023, 1, 1) + timedelta(days=9 * n), 100.0)
        for n in range(12)
    ]
    job = PriceAlerts(spark, out_dir)
    job.apply(b.make_dataframe(spark, "price_history", rows), 0)
    job.apply(b.make_dataframe(spark, "price_history", rows[:1]), 1)
    assert job.entries.version == 1
    job.apply(
        b.make_dataframe(
            spark, "price_history", [b.price_entry(50, date(2023, 1, 28), 200.0)]
        ),
        2,
    )
    assert rewritten_partitions(job.entries) == ["2023-01-28"]
    assert_rows(
        job.result().select("entry_id", "previous_entry_id"), [(50, 3), (4, 50)]
    )


def test_late_capture_updates_multi_day_session_without_rewriting_later_sessions(
    spark, out_dir
):
    rows = [b.capture(n, "", seconds=300 * n) for n in (*range(600), 3000)]
    job = FetchSessions(spark, out_dir)
    job.apply(b.make_dataframe(spark, "report_pages", rows), 0)
    job.apply(
        b.make_dataframe(spark, "report_pages", [b.capture(-1, "", seconds=1)]), 1
    )
    assert_rows(job.result().select("n_captures"), [(601,), (1,)])
    assert rewritten_partitions(job.totals) == ["2024-01-07"]


def test_corrected_quote_rewrites_only_its_own_partition(spark, out_dir):
    def make_report(capture_id: int, day: int, low: int) -> dict:
        return b.capture(
            capture_id,
            b.daily_page(f"January {low} to {low + 2}", published=f"{day} Jan 2024"),
        )

    job = DailyQuotes(spark, out_dir)
    job.apply(
        b.make_dataframe(
            spark, "report_pages", [make_report(day, day, 300) for day in (3, 4, 5)]
        ),
        0,
    )
    job.apply(b.make_dataframe(spark, "report_pages", [make_report(9, 4, 310)]), 1)
    assert rewritten_partitions(job.quotes) == ["2024-01-04"]
    assert_rows(
        job.result().select("capture_id", "m0"), [(3, 301.0), (9, 311.0), (5, 301.0)]
    )


def test_scratch_tables_are_deleted_after_use(spark):
    with scratch_tables(spark) as materialize:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
