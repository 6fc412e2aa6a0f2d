"""Tests for the price summary, using hand-built cases and the brute-force reference implementation."""

from dataclasses import replace
from datetime import date, timedelta
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from pricedesk import DEFAULT_RULES
from pricedesk.operators.discovery import WEEKLY, filter_due_fetches
from pricedesk.operators.gating import validate_runs
from pricedesk.plans.reports import health, summary
from pricedesk.sources.archive import read_page_inputs
from pricedesk.sources.tables import SchemaMismatch
from tests import brute_force
from tests import builders as b
from tests.brute_force import group_rows, select_columns
from tests.comparing import assert_rows

LINE_COLUMNS = ("run_id", "ordinal", "value", "reference_date", "actual_date", "status")


def test_complete_run_produces_five_lines(spark, tables):
    result = summary.price_summary(spark, tables(**b.complete_run(b.run(1))))
    assert_rows(
        result.select(*LINE_COLUMNS),
        [
            (1, 0, 312.5, "20240105", "20240105", "ok"),
            (1, 1, 310.5, "20240105", "20240105", "ok"),
            (1, 2, 1005.0, "20240105", "20240105", "ok"),
            (1, 3, 313.0, "20240105", "20240104", "ok"),
            (1, 4, 345.0, "20240101", "20231229", "ok"),
        ],
    )


def test_bad_report_affects_only_its_own_run_and_cadence(spark, tables):
    bad_number, truncated_file, failed_retry = (
        b.complete_run(b.run(run_id)) for run_id in (1, 2, 3)
    )
    bad_number["report_pages"][2]["html"] = b.daily_page(
        "Jan 1 to 2", "Feb 1 to 2", "Mar 1 to 2", "Apr 1.2.3 to 4"
    )
    truncated_file["workbooks"][0]["content"] = b.xlsx_from_grid(b.SHEET)[:-40]
    failed_retry["report_pages"].append(
        b.capture(99, None, url=f"{b.SITE}/m", by=b.run(3), seconds=11, status=503)
    )
    rows = b.union_tables(
        bad_number, truncated_file, failed_retry, {"runs": [b.run(4, date(2024, 1, 8))]}
    )

    result = summary.price_summary(spark, tables(**rows))
    assert_rows(
        result.filter("status != 'ok'").select(*LINE_COLUMNS),
        [
            *(
                (1, ordinal, None, "20240105", "20240105", "malformed")
                for ordinal in range(3)
            ),
            (2, 3, None, "20240105", None, "missing"),
            (3, 4, None, "20240101", None, "missing"),
            *((4, ordinal, None, None, None, "missing") for ordinal in range(3)),
            (4, 3, None, "20240105", None, "missing"),
        ],
    )


def test_marker_with_out_of_range_tenor_is_missing(spark, tables):
    markers = [
        b.MARKERS[0] | {"tenor": 3},
        b.MARKERS[3] | {"tenor": -1},
        b.MARKERS[4] | {"cadence": "yearly"},
    ]
    result = summary.price_summary(
        spark, tables(markers=markers, **b.complete_run(b.run(1)))
    )
    assert_rows(
        result.select(*LINE_COLUMNS),
        [(1, 0, None, None, None, "missing"), (1, 3, None, None, None, "missing")],
    )


def test_custom_rules_select_another_product(spark, tables):
    rules = replace(
        DEFAULT_RULES,
        heading="Toluene (Gulf basis)",
        product="Toluene",
        price_phrases=["average value of"],
        weekly_weekdays=[2],
        month_first_days=8,
    )
    result = summary.price_summary(
        spark, tables(**b.complete_run(b.run(1, date(2024, 1, 10)))), rules
    )
    assert_rows(
        result.select("ordinal", "value"),
        [(0, 1.5), (1, None), (2, None), (3, 305.5), (4, 310.0)],
    )


@pytest.mark.parametrize("fault", ["absent", "string"])
def test_invalid_schema_raises_schema_mismatch(spark, tables, fault):
    data_dir = tables()
    runs = b.arrow_table("runs", [b.run(1)]).drop_columns("run_date")
    pq.write_table(
        runs if fault == "absent" else runs.append_column("run_date", [["x"]]),
        f"{data_dir}/runs.parquet",
    )
    with pytest.raises(SchemaMismatch, match=f"run_date should be date but is {fault}"):
        summary.price_summary(spark, data_dir)


def test_price_summary(spark, data_dir):
    result = summary.price_summary(spark, data_dir)
    expected = brute_force.summary(data_dir)
    assert len(group_rows(expected, "cadence", "status")) == 7
    assert_rows(result, select_columns(expected, result.columns))


def test_weekly_price(spark, data_dir):
    result = summary.weekly_price(spark, data_dir)
    assert_rows(
        result,
        select_columns(
            group_rows(brute_force.summary(data_dir), "cadence")["weekly",],
            result.columns,
        ),
    )


def test_extraction_health(spark, data_dir):
    expected = []
    for level in range(4):
        for key, lines in group_rows(
            brute_force.summary(data_dir), *("cadence", "month", "feed_id")[:level]
        ).items():
            counts = [
                len(group_rows(lines, "status")[status,])
                for status in ("ok", "missing", "malformed")
            ]
            totals = (
                len(lines),
                len(group_rows(lines, "run_id")),
                *counts,
                counts[0] / len(lines),
            )
            expected.append((level, *key, *[None] * (3 - level), *totals))
    assert_rows(health.extraction_health(spark, data_dir), expected)


def test_every_missing_price_has_a_reason(spark, data_dir):
    unpriced_lines = [
        line for line in brute_force.summary(data_dir) if line["status"] != "ok"
    ]
    explained = health.explain_missing_prices(spark, data_dir).dropna(subset="reason")
    assert_rows(
        explained.select("run_id", "ordinal", "url"),
        select_columns(unpriced_lines, ["run_id", "ordinal", "url"]),
    )


def test_each_failure_mode_reports_its_own_reason(spark, tables):
    # Maps each reason to (table, row index, field overrides, ordinals of the lines left without a price).
    faults = {
        "no_link": ("report_pages", 1, {"html": b.page()}, [3]),
        "index_not_captured": ("report_pages", 1, {"role": "other"}, [3]),
        "index_fetch_failed": (
            "report_pages",
            0,
            {"status": 503, "html": None},
            [0, 1, 2, 4],
        ),
        "unreadable_file": (
            "workbooks",
            0,
            {"content": b.xlsx_from_grid(b.SHEET)[:-40]},
            [3],
        ),
        "not_captured": ("report_pages", 4, {"url": "elsewhere"}, [4]),
        "fetch_failed": ("report_pages", 4, {"status": 403, "html": b.page()}, [4]),
        "no_price_phrase": ("report_pages", 4, {"html": b.page()}, [4]),
        "bad_number": (
            "report_pages",
            2,
            {"html": b.daily_page("May 1.2.3 to 4")},
            [0, 1, 2],
        ),
        "no_quotes": ("report_pages", 2, {"html": b.daily_page()}, [0, 1, 2]),
        "too_few_quotes": (
            "report_pages",
            2,
            {"html": b.daily_page("May 1 to 2")},
            [1, 2],
        ),
        "no_attachment": ("report_pages", 3, {"html": b.page()}, [3]),
        "not_downloaded": ("workbooks", 0, {"url": "elsewhere"}, [3]),
        "download_failed": ("workbooks", 0, {"status": None}, [3]),
        "no_price_column": (
            "workbooks",
            0,
            {"content": b.xlsx_from_grid(b.SHEET[2:])},
            [3],
        ),
        "last_row_unpriced": (
            "workbooks",
            0,
            {"content": b.xlsx_from_grid([*b.SHEET, ["Note"]])},
            [3],
        ),
    }
    runs, expected = [], []
    for run_id, (reason, (table, row_idx, overrides, ordinals)) in enumerate(
        faults.items()
    ):
        runs.append(b.complete_run(b.run(run_id)))
        runs[-1][table][row_idx] |= overrides
        expected += [(run_id, ordinal, reason) for ordinal in ordinals]
    result = health.explain_missing_prices(spark, tables(**b.union_tables(*runs)))
    assert_rows(result.select("run_id", "ordinal", "reason"), expected)
    source_ids = {
        row.reason: (row.capture_id, row.download_id) for row in result.collect()
    }
    assert [
        reason for reason, (capture_id, _) in source_ids.items() if capture_id is None
    ] == ["index_not_captured"]
    assert (
        source_ids.items()
        >= {"no_link": (1, None), "index_fetch_failed": (20, None)}.items()
    )
    assert source_ids["unreadable_file"] == (33, 30)


def test_hand_check_sample(spark, data_dir):
    def sampling_hash(line: dict) -> str:
        return sha256(f"{line['run_id']}:{line['ordinal']}".encode()).hexdigest()

    groups = group_rows(
        brute_force.summary(data_dir), "month", "ordinal", "status"
    ).values()
    result = health.hand_check_sample(spark, data_dir)
    assert_rows(
        result,
        select_columns(
            [line for lines in groups for line in sorted(lines, key=sampling_hash)[:5]],
            result.columns,
        ),
    )


def test_weekly_price_revisions(spark, data_dir):
    weekly = group_rows(
        group_rows(brute_force.compute_current_summary(data_dir), "cadence")["weekly",],
        "feed_id",
        "run_date",
    )
    expected = []
    for (feed_id, day), [friday] in weekly.items():
        for monday in weekly.get((feed_id, day + timedelta(days=3)), []):
            values = (friday["value"], monday["value"])
            urls = (friday["url"], monday["url"])
            change = None if None in values else values[1] - values[0]
            same_week = friday["actual_date"] == monday["actual_date"]
            outcomes = {
                "incomplete": change is None,
                "other_week": not same_week,
                "revised": change,
                "confirmed": True,
            }
            link_changed = None if None in urls else urls[0] != urls[1]
            expected.append(
                (
                    feed_id,
                    day,
                    *values,
                    change,
                    link_changed,
                    next(filter(outcomes.get, outcomes)),
                )
            )
    assert expected
    assert_rows(health.weekly_price_revisions(spark, data_dir), expected)


def test_discovery_attempt_fails_without_all_report_links(spark, tables):
    daily = b.link("/d", b.DAILY_TITLE)
    monthly = b.link("/m", b.MONTHLY_TITLE)
    listing = ("listing", daily + monthly)
    search = ("search", b.link("/w", b.WEEKLY_TITLE))
    sign_in = ("listing", b.page("Sign in"))
    empty_search = ("search", b.page())
    # Each case pairs (page, offset in seconds) fetches with the expected (attempts, failures, outcome, hasty).
    cases = [
        ([(listing, 0), (search, 1)], (1, 0, "clean", False)),
        ([(sign_in, 0), (listing, 5), (search, 6)], (2, 1, "recovered", False)),
        (
            [(sign_in, offset) for offset in (0, 5, 15, 30, 50)],
            (5, 5, "gave_up", False),
        ),
        (
            [(listing, 0), (empty_search, 1), (listing, 9), (search, 10)],
            (2, 1, "recovered", False),
        ),
        ([(listing, 0), (empty_search, 1)], (1, 1, "stopped_early", False)),
        (
            [(sign_in, 0), (sign_in, 0), (sign_in, 0), (listing, 100), (search, 101)],
            (4, 3, "recovered", True),
        ),
        ([(("listing", daily), 0), (search, 1)], (1, 1, "stopped_early", False)),
        (
            [(("listing", b.link(None, b.DAILY_TITLE) + monthly), 0), (search, 1)],
            (1, 1, "stopped_early", False),
        ),
        (
            [(listing, 0), (("search", b.link("", b.WEEKLY_TITLE)), 1)],
            (1, 1, "stopped_early", False),
        ),
        ([(listing, 0)], (1, 1, "stopped_early", False)),
        ([], (0, 0, "never_tried", False)),
    ]
    pages = [
        b.capture(run_id * 10 + fetch_idx, html, role, by=b.run(run_id), seconds=offset)
        for run_id, (fetches, _) in enumerate(cases)
        for fetch_idx, ((role, html), offset) in enumerate(fetches)
    ]
    result = health.discovery_retries(
        spark, tables(runs=list(map(b.run, range(len(cases)))), report_pages=pages * 2)
    )
    expected = [(run_id, *row) for run_id, (_, row) in enumerate(cases)]
    assert_rows(
        result.select("run_id", "attempts", "failures", "outcome", "hasty"), expected
    )


def test_discovery_succeeds_iff_validation_finds_all_three_links(spark, data_dir):
    joined = validate_runs(*read_page_inputs(spark, data_dir)).join(
        health.discovery_retries(spark, data_dir), "run_id"
    )
    pairs = joined.selectExpr(
        "verdict like 'no%link'", "outcome in ('clean', 'recovered')"
    ).distinct()
    assert_rows(pairs, [(True, False), (False, True)])


def test_weekly_price_handles_large_header_offset_and_mismatched_fetch_dates(
    spark, tables
):
    rows = b.complete_run(b.run(1))
    rows["workbooks"][0]["content"] = b.xlsx_from_grid([["Note"]] * 90 + b.SHEET)
    for fetch in (*rows["report_pages"], *rows["workbooks"]):
        fetch["run_date"] += timedelta(days=1)
    result = summary.weekly_price(
        spark, tables(**rows), replace(DEFAULT_RULES, header_rows=100)
    )
    assert_rows(result.select("value"), [(313.0,)])


def test_excludes_fetches_for_runs_not_due(spark):
    friday = b.run(1)
    tuesday = b.run(2, date(2024, 1, 9))
    pages = [
        b.capture(1, "", by=friday),
        b.capture(2, "", by=tuesday),
        b.capture(3, "", run_date=date(2024, 1, 9)),
    ]
    pages = b.make_dataframe(spark, "report_pages", pages)
    runs = b.make_dataframe(spark, "runs", [friday, tuesday])
    assert_rows(
        filter_due_fetches(pages, runs, WEEKLY, DEFAULT_RULES).select("capture_id"),
        [(1,), (3,)],
    )
