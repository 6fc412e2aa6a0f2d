"""Tests for gating runs, loading historical emails and pruning the archive. All emails are synthetic."""

from datetime import date

import pytest
from pricedesk.plans.reports import records
from pricedesk.sinks.captures import CaptureStore
from pricedesk.sinks.gate import RunVerdictStore
from tests import builders as b
from tests.comparing import assert_rows
from tests.faults import SimulatedCrash, crash_at_commit

TUESDAY = date(2024, 1, 16)


def test_failed_runs_are_quarantined_and_date_is_queued_until_a_run_passes(
    spark, tables, out_dir
):
    runs = [
        b.complete_run(b.run(run_id, b.FRIDAY if run_id < 3 else TUESDAY))
        for run_id in range(6)
    ]
    runs[1]["report_pages"][2]["status"] = 503
    runs[2]["report_pages"][0]["html"] = b.page("Sign in")
    runs[3]["report_pages"][0]["html"] = b.link("/d", b.DAILY_TITLE)
    runs[4]["report_pages"][1]["html"] = None
    runs[5]["report_pages"][2]["status"] = None
    expected = [
        (0, "passed", False, False),
        (1, "passed", True, False),
        (2, "no_daily_link", False, False),
        (3, "no_monthly_link", False, False),
        (4, "no_weekly_link", False, False),
        (5, "no_daily_answer", False, True),
    ]
    result = records.gate_failed_runs(
        spark, tables(**b.union_tables(*runs, runs[1])), out_dir
    )
    assert_rows(result.drop("feed_id", "run_date"), expected)
    assert_rows(
        RunVerdictStore(spark, out_dir)
        .table("relaunch_queue")
        .read()
        .select("feed_id", "run_date"),
        [(1, TUESDAY)],
    )

    records.gate_failed_runs(
        spark, tables(**b.complete_run(b.run(6, TUESDAY))), out_dir
    )
    for name, ids in {
        "relaunch_queue": [],
        "released_runs": [1, 6],
        "quarantined_runs": [2, 3, 4, 5],
    }.items():
        assert_rows(
            RunVerdictStore(spark, out_dir).table(name).read().select("run_id"),
            zip(ids),
        )


def test_pruning_retains_evidence_and_is_idempotent_after_crash(spark, tables, out_dir):
    extra_pages = [
        b.capture(1, "é", "listing", seconds=1),
        b.capture(2, None, by=b.run(9, date(2024, 3, 1))),
    ] * 2
    rows = b.union_tables(
        b.complete_run(b.run(1)),
        b.complete_run(b.run(2, TUESDAY)),
        {"report_pages": extra_pages},
    )
    expected_ids = {
        ("page", "evidence"): [10, 11, 12, 13, 14, 20, 21, 22],
        ("page", "recent"): [2],
        ("page", "expired"): [1, 23, 24],
        ("workbook", "evidence"): [10],
        ("workbook", "expired"): [20],
    }
    with crash_at_commit(3), pytest.raises(SimulatedCrash):
        records.prune_capture_archive(spark, tables(**rows), out_dir)
    assert CaptureStore(spark, out_dir).table("page").read().count() == 12
    for _ in range(2):
        result = records.prune_capture_archive(spark, tables(**rows), out_dir)
        assert_rows(
            result.select("kind", "action", "item_id"),
            [(*key, n) for key, ids in expected_ids.items() for n in ids],
        )
    assert_rows(
        result.filter("item_id < 3").select("run_id", "n_bytes"), [(1, 2), (9, 0)]
    )
    store = CaptureStore(spark, out_dir)
    assert store.log.version == 3 and store.table("page").read().count() == 9
    assert_rows(
        store.table("workbook").read().select("download_id", "content"),
        [(10, b.xlsx_from_grid(b.SHEET))],
    )
