"""Small test cases with hand-computed results, for jobs otherwise checked only against their reference SQL."""

from datetime import date, timedelta
from math import log, sqrt

import pytest

from pricedesk.cli import JOBS
from tests import builders as b
from tests.comparing import assert_rows

DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
MAR = date(2024, 3, 1)
HUB_FEEDS = [{"feed_id": feed_id, "hub": "gulf"} for feed_id in (1, 2, 3)]
HEADERS = [["MARKET", "Benzene"], ["TYPE", "Spot"]]


def jan(day: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return JAN + timedelta(days=day - 1)


WEEKDAYS = [day for day in range(1, 32) if jan(day).weekday() < 5]


def book(*entries: tuple) -> dict:
    """Build price book tables from (day, price) tuples, each with an optional ordinal, feed ID and dict of extra fields."""
    rows = []
    for entry_id, (day, price, *extra_args) in enumerate(entries, 1):
        fields = (
            extra_args.pop() if extra_args and isinstance(extra_args[-1], dict) else {}
        )
        rows.append(b.price_entry(entry_id, jan(day), price, *extra_args, **fields))
    return {"price_history": rows, "feeds": HUB_FEEDS}


def sheets(*grids: list[list]) -> dict:
    return {
        "archived_sheets": [
            {"sheet_id": n, "feed_id": 1, "run_date": jan(n)}
            for n in range(1, len(grids) + 1)
        ],
        "sheet_cells": [
            cell
            for n, grid in enumerate(grids, 1)
            for cell in b.sheet_cells(n, grid) * 2
        ],
    }


def make_capture_tables(role: str, *pages: str) -> dict:
    return {
        "report_pages": [b.capture(n, html, role) for n, html in enumerate(pages, 1)]
        * 2
    }


def make_quote_block(gallon_quote: str, ton_quote: str) -> str:
    return b.product_block(
        "Xylene (Gulf basis)", [f"May {gallon_quote}"], (f"May {ton_quote}",)
    )


def make_edition_capture(edition: int, previous_edition: int) -> dict:
    return b.capture(
        edition,
        b.link(f"/{previous_edition}", "previous EDITION"),
        url=f"{b.SITE}/{edition}",
    )


def make_redirect_check(path: str, target_path: str) -> dict:
    urls = {"url": f"{b.SITE}/{path}", "moved_to": f"{b.SITE}/{target_path}"}
    return {"check_id": ord(path), "status": 301, "seen_at": b.timestamp_at(MAR)} | urls


# Maps each job name to (input tables, columns to compare, expected rows).
CASES = {
    "forward_curve_spreads": (
        book((1, 10), (1, 12, 1), (1, 15, 2), (2, 10), (2, 9, 1), (2, 0, 2)),
        "run_date m2 spread_1 spread_2 shape",
        [(jan(1), 15.0, 2.0, 3.0, "contango"), (jan(2), None, -1.0, None, None)],
    ),
    "filled_price_calendar": (
        book((4, 10), (6, 11), (9, None)),
        "business_day price age_days",
        [(jan(4), 10.0, 0), (jan(5), 10.0, 1), (jan(8), 11.0, 2), (jan(9), 11.0, 3)],
    ),
    "monthly_price_bars": (
        book((1, 12), (2, 30), (3, 18), (32, 10)),
        "month n_days open high low close mean mean_ratio",
        [
            (JAN, 3, 12.0, 30.0, 12.0, 18.0, 20.0, None),
            (FEB, 1, 10.0, 10.0, 10.0, 10.0, 10.0, 0.5),
        ],
    ),
    "rolling_price_stats": (
        book((1, 10), (2, 20), (29, 10)),
        "run_date log_return n_days mean volatility",
        [
            (jan(1), None, 1, 10.0, None),
            (jan(2), log(2), 2, 15.0, None),
            (jan(29), -log(2), 2, 15.0, sqrt(2) * log(2)),
        ],
    ),
    "price_spikes": (
        book((1, 100), (2, 1000), (3, 104), (4, 102), (5, 7, 1)),
        "price usual spike",
        [
            (100.0, 104.0, False),
            (1e3, 102.0, True),
            (104.0, 102.0, False),
            (102.0, 104.0, False),
            (7.0, None, False),
        ],
    ),
    "rolled_front_month_index": (
        book((30, 10), (31, 11), (31, 20, 1), (32, 22), (61, 50)),
        "run_date factor index_level",
        [
            (jan(30), None, 100.0),
            (jan(31), 1.1, 110.0),
            (FEB, 1.1, 121.0),
            (MAR, None, 121.0),
        ],
    ),
    "weekly_daily_reconciliation": (
        book((1, 10), (5, 20), (5, 12, 3), (8, 30, 3), (12, 9, 3)),
        "friday weekly n_days daily_mean ratio outside",
        [(jan(5), 30.0, 2, 15.0, 2.0, True), (jan(12), 9.0, 0, None, None, None)],
    ),
    "contract_spot_basis": (
        book(
            (1, 9),
            (2, 7, 4, {"reference_date": "20240101"}),
            (30, 8, 4, {"reference_date": "20240201"}),
            (31, 10),
        ),
        "run_date contract_start basis",
        [(jan(1), None, None), (jan(31), JAN, 3.0)],
    ),
    "smoothed_prices": (
        book((1, 100), (2, 1000), (9, 96)),
        "smoothed",
        [(100.0,), (106.0,), (103.0,)],
    ),
    "hub_consensus": (
        book((1, 99), (1, 10), (1, 10, 0, 2), (1, 16, 0, 3), (1, 1, 0, 4)),
        "n_feeds consensus low_feed_id high_feed_id",
        [(3, 10.0, 1, 3)],
    ),
    "feed_correlations": (
        book(
            *(
                (day, 10 + n % 2, 0, feed)
                for feed in (1, 2, 3)
                for n, day in enumerate(WEEKDAYS[feed:])
            )
        ),
        "feed_a feed_b n_days correlation",
        [(1, 2, 20, -1.0)],
    ),
    "top_daily_movers": (
        book((1, 8), (9, 10), (2, 8, 0, 2), (9, 4, 0, 2), (8, 8, 0, 3), (9, 6, 0, 3)),
        "place feed_id move",
        [(1, 2, -0.5), (2, 1, 0.25), (3, 3, -0.25)],
    ),
    "price_versions": (
        book((1, 5), (1, 5), (1, None), (1, 5, {"recorded_at": b.timestamp_at(FEB)})),
        "version entry_id price valid_to",
        [
            (1, 1, 5.0, b.timestamp_at(JAN)),
            (2, 3, None, b.timestamp_at(FEB)),
            (3, 4, 5.0, None),
        ],
    ),
    "month_close_restatements": (
        book(
            (1, 10),
            (2, 20),
            (3, 60),
            (2, 30, {"recorded_at": b.timestamp_at(FEB)}),
            (3, 0, {"recorded_at": b.timestamp_at(FEB)}),
        ),
        "closing_days final_days closing_mean final_mean changed_days",
        [(3, 2, 30.0, 20.0, 2)],
    ),
    "stale_prices": (
        book(
            (1, 5, {"actual_date": "20240101"}),
            (3, 5, {"actual_date": " 20240101"}),
            (4, 5, {"actual_date": "?"}),
        ),
        "run_date age_days stale",
        [(jan(1), 0, False), (jan(3), 2, True), (jan(4), None, None)],
    ),
    "price_outages": (
        book((1, 5), (2, None), (9, float("nan")), (10, 0), (11, None)),
        "first_date last_date n_reports recovered_on price_before",
        [(jan(2), jan(9), 2, jan(10), 5.0), (jan(11), jan(11), 1, None, 0.0)],
    ),
    "pivot_prices_by_weekday": (
        book((1, 5), (1, 6), (3, 0), (5, float("inf")), (13, 9)),
        "week_start quote_no mon tue wed fri",
        [(jan(1), "Q-0", 6.0, None, 0.0, None)],
    ),
    "head_tail_rows": (
        sheets([*HEADERS, ["week", 3, 5]]),
        "ordinal row_idx label mean",
        [
            (0, 0, "MARKET", None),
            (1, 1, "TYPE", None),
            (2, 2, "week", 4.0),
            (3, 1, "TYPE", None),
            (4, 2, "week", 4.0),
        ],
    ),
    "sheet_price_series": (
        sheets([*HEADERS, [JAN, 3, 5], [FEB, 3, "n/a"], ["note", 1, 2]], [[JAN, 3, 5]]),
        "sheet_id product kind row_idx price_date mean",
        [(1, "Benzene", "Spot", 2, JAN, 4.0)],
    ),
    "sheet_restatements": (
        sheets(
            [*HEADERS, [JAN, 3, 5]],
            [*HEADERS, [FEB, 1, 2], [JAN, "3.0", 5]],
            HEADERS,
            [*HEADERS, [JAN, 3, 6]],
        ),
        "sheet_id old_sheet_id old_high high",
        [(4, 2, 5.0, 6.0)],
    ),
    "sheet_layout_changes": (
        sheets(b.SHEET, b.SHEET, [["Title"], *HEADERS, [JAN, 3, 5]], []),
        "sheet_id old_price_col price_col headers_moved broke",
        [(3, 3, 1, False, False), (4, 1, None, True, True)],
    ),
    "column_widths": (
        sheets([[" é ", None, "0", ""], ["ab"]]),
        "col_idx width",
        [(0, 8), (1, 5), (2, 5)],
    ),
    "missing_issues": (
        make_capture_tables(
            "search",
            *(
                b.link(None, f"{b.WEEKLY_TITLE} Issue {n}")
                for n in (3, 4, "6 revised", 8)
            ),
        ),
        "first_missing last_missing n_missing",
        [(5, 7, 3)],
    ),
    "listing_order_audit": (
        make_capture_tables(
            "listing",
            "".join(
                b.link("/", f"{b.DAILY_TITLE} - {day} Jan 2024") for day in (2, 5, 5)
            ),
            b.page(),
        ),
        "first_pos first_date newest_pos days_behind",
        [(0, jan(2), 1, 3)],
    ),
    "silent_page_edits": (
        make_capture_tables(
            "report", "<p>a<p>b", "<p id=x>a<!-- c --><p>b", "<p>a<p>B<p>c<p>c"
        ),
        "capture_id old_capture_id lines_added lines_removed",
        [(3, 2, 2, 1)],
    ),
    "delivery_month_check": (
        make_capture_tables(
            "report",
            b.daily_page(
                "DEC 1 to 2", "February 1 to 2", "Prompt 1 to 2", "April 1 to 2"
            ),
        ),
        "tenor assumed_month named_month shift",
        [(0, JAN, DEC, -1), (1, FEB, FEB, 0), (2, MAR, None, None)],
    ),
    "unit_conversion_check": (
        make_capture_tables(
            "report",
            *(
                make_quote_block("90 to 110", ton_quote)
                for ton_quote in ("300 to 300", "299 to 303", "3,000 to 3,000")
            ),
        ),
        "capture_id factor usual_factor suspect",
        [(1, 3.0, 3.01, False), (2, 3.01, 3.01, False), (3, 30.0, 3.01, True)],
    ),
    "frequent_link_titles": (
        make_capture_tables(
            "listing",
            "".join(
                b.link("/", text)
                for text in ("News - 5 Jan", "NEWS, old", "2024", "Other")
            ),
        ),
        "title n_links",
        [("news", 2), ("other", 1)],
    ),
    "all_product_quotes": (
        make_capture_tables(
            "report",
            make_quote_block("1 to 2", "4 to 6")
            + b.paragraphs("Styrene (Gulf basis)", "June 7 to 9"),
        ),
        "line_pos product unit mean",
        [(2, "xylene", "cents_per_gallon", 1.5), (4, "xylene", "usd_per_ton", 5.0)],
    ),
    "web_page_text_and_links": (
        {
            "pages": [
                {
                    "page_id": 1,
                    "url": "http://A?b",
                    "html": b.link("", "x") + b.link("//c", "y"),
                },
                {"page_id": 2},
            ]
        },
        "page_id text n_links first_url",
        [(1, "x\ny", 2, "http://A//c"), (2, None, 0, None)],
    ),
    "follow_links": (
        {
            "runs": [b.run(1)],
            "report_pages": [
                *b.complete_run(b.run(1))["report_pages"][:3:2],
                b.capture(99, None, url=f"{b.SITE}/d"),
            ],
        },
        "category attempts capture_id outcome",
        [
            ("Daily", 2, 99, "failed"),
            ("Weekly", 0, None, "no_link"),
            ("Monthly", 0, None, "not_captured"),
        ],
    ),
    "repair_source_links": (
        b.complete_run(b.run(1))
        | {
            "redirects": [
                make_redirect_check("d", "e"),
                make_redirect_check("e", "f"),
                make_redirect_check("w", "w"),
            ]
        },
        "category current_url state",
        [
            ("Daily", f"{b.SITE}/f", "moved"),
            ("Weekly", None, "looped"),
            ("Monthly", f"{b.SITE}/m", "unchecked"),
        ],
    ),
    "edition_chains": (
        {
            "report_pages": [
                make_edition_capture(3, 2),
                make_edition_capture(2, 1),
                make_edition_capture(7, 7),
            ]
        },
        "oldest_url depth missing_url",
        [
            (f"{b.SITE}/2", 1, f"{b.SITE}/1"),
            (f"{b.SITE}/2", 0, f"{b.SITE}/1"),
            (None, None, None),
        ],
    ),
    "rank_business_days": (
        {"runs": [b.run(1, JAN), b.run(1, JAN), b.run(2, JAN), b.run(3, jan(6))]},
        "business_day from_start from_end n_runs n_feeds",
        [
            (JAN, 1, 23, 2, 1),
            *((jan(day), n, 24 - n, 0, 0) for n, day in enumerate(WEEKDAYS[1:], 2)),
        ],
    ),
    "missed_runs": (
        {"runs": [b.run(1, jan(4)), b.run(2, jan(7)), b.run(3, jan(10))]},
        "missed_date weekly_due monthly_due last_run_date",
        [
            (jan(5), True, True, jan(4)),
            (jan(8), True, False, jan(7)),
            (jan(9), False, False, jan(7)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    data_dirs = {
        name: b.write_tables(tmp_path_factory.mktemp(name), **rows)
        for name, (rows, _, _) in CASES.items()
    }
    return side_by_side(lambda name: JOBS[name](spark, data_dirs[name]).toArrow())


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(results, name):
    _, columns, expected = CASES[name]
    assert_rows(results[name].result().select(columns.split()), expected)
