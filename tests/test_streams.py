"""Streaming jobs converge to the batch result despite out-of-order data, duplicates and crashes."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import count, pairwise
from operator import itemgetter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from pricedesk.sources.archive import read_archive
from pricedesk.sources.tables import SchemaMismatch, read_table
from pricedesk.streaming import fetches, prices, reports
from tests import brute_force
from tests import builders as b
from tests.brute_force import Page, group_rows
from tests.comparing import assert_rows, collect_sorted_rows, stated
from tests.faults import SimulatedCrash, crash_at_commit

RECORDED_ORDER_KEY = itemgetter("recorded_at", "entry_id")


def distinct(data_dir: str, table: str) -> list[dict]:
    return list(
        {next(iter(row.values())): row for row in b.load_rows(data_dir, table)}.values()
    )


def failed(capture: dict) -> bool:
    return capture["status"] != 200 or capture["html"] is None


def is_valid(entry: dict) -> bool:
    return entry["price"] is not None and 0 < entry["price"] < math.inf


def expected_reports(data_dir):
    columns = "feed_id run_date ordinal run_id marker quote_no value reference_date actual_date status".split()
    return brute_force.select_columns(
        brute_force.compute_current_summary(data_dir), columns
    )


def expected_quotes(data_dir):
    latest = {}
    for row in sorted(
        distinct(data_dir, "report_pages"), key=itemgetter("fetched_at", "capture_id")
    ):
        text = (
            Page(row["html"]).text
            if row["role"] == "report" and not failed(row)
            else ""
        )
        day = brute_force.parse_date(text)
        means = brute_force.compute_daily_means(text)
        if day and means and None not in means:
            latest[row["feed_id"], day] = (row["capture_id"], *(means + [None] * 2)[:3])
    return [(*key, *quotes) for key, quotes in latest.items()]


def expected_catalog(data_dir):
    site_roots = {
        feed["feed_id"]: feed["site_root"] for feed in b.load_rows(data_dir, "feeds")
    }
    titles = {
        "daily": b.DAILY_TITLE,
        "weekly": b.WEEKLY_TITLE,
        "monthly": b.MONTHLY_TITLE,
    }
    fetch_times = defaultdict(dict)
    for row in distinct(data_dir, "report_pages"):
        for href, text in (
            Page(row["html"] or "").links
            if row["role"] in ("listing", "search")
            else ()
        ):
            cadence = next(
                (
                    cadence
                    for cadence, title in titles.items()
                    if title.lower() in text.lower()
                ),
                None,
            )
            if href and cadence:
                url = site_roots.get(row["feed_id"], "") * href.startswith("/") + href
                fetch_times[row["feed_id"], cadence, url][row["capture_id"]] = row[
                    "fetched_at"
                ]
    return [
        (*key, min(times.values()), max(times.values()), len(times))
        for key, times in fetch_times.items()
    ]


def expected_board(data_dir):
    daily_groups = group_rows(
        distinct(data_dir, "price_history"), "feed_id", "run_date", "ordinal"
    ).values()
    valid_entries = list(
        filter(
            is_valid, (max(entries, key=RECORDED_ORDER_KEY) for entries in daily_groups)
        )
    )
    latest = [
        max(series, key=itemgetter("run_date"))
        for series in group_rows(valid_entries, "feed_id", "ordinal").values()
    ]
    return brute_force.select_columns(
        latest, ["feed_id", "ordinal", "run_date", "entry_id", "price"]
    )


def expected_alerts(data_dir):
    entries = sorted(
        filter(is_valid, distinct(data_dir, "price_history")), key=RECORDED_ORDER_KEY
    )
    return [
        (
            current["entry_id"],
            *key,
            current["price"],
            previous["entry_id"],
            previous["price"],
        )
        for key, series in group_rows(entries, "feed_id", "ordinal").items()
        for previous, current in pairwise(series)
        if 10 * abs(current["price"] - previous["price"]) > previous["price"]
    ]


def expected_health(data_dir):
    rows = [
        row | {"hour": row["fetched_at"].replace(minute=0, second=0, microsecond=0)}
        for row in distinct(data_dir, "report_pages")
    ]
    return [
        (
            *key,
            len(captures),
            sum(map(failed, captures)),
            sum(len((row["html"] or "").encode()) for row in captures),
        )
        for key, captures in group_rows(rows, "hour", "role").items()
    ]


def expected_sessions(data_dir):
    sessions = []
    for row in sorted(
        distinct(data_dir, "report_pages"), key=itemgetter("feed_id", "fetched_at")
    ):
        feed_id = row["feed_id"]
        fetched_at = row["fetched_at"]
        in_session = (
            sessions
            and sessions[-1][0] == feed_id
            and fetched_at - sessions[-1][2] <= timedelta(minutes=5)
        )
        _, start, _, captures, attempts, failures = (
            sessions.pop() if in_session else (feed_id, fetched_at, fetched_at, 0, 0, 0)
        )
        counts = (
            captures + 1,
            attempts + (row["role"] == "listing"),
            failures + failed(row),
        )
        sessions.append((feed_id, start, fetched_at, *counts))
    return sessions


def expected_pairs(data_dir):
    urls = dict(
        collect_sorted_rows(
            stated("first_attachment", data_dir), "capture_id", "attachment_url"
        )
    )
    downloads = group_rows(distinct(data_dir, "workbooks"), "run_id", "url")
    pairs = []
    for page in distinct(data_dir, "report_pages"):
        if url := urls.get(page["capture_id"]):
            start, end = page["fetched_at"], page["fetched_at"] + timedelta(minutes=10)
            for file in [
                file
                for file in downloads[page["run_id"], url]
                if start <= file["fetched_at"] <= end
            ] or [{}]:
                pairs.append(
                    (
                        page["capture_id"],
                        file.get("download_id"),
                        page["run_id"],
                        url,
                        file.get("status"),
                    )
                )
    return pairs


def feeds_of(spark, data_dir):
    return read_table(spark, data_dir, "feeds")


# (job class, static input readers, streaming source tables, expected result function)
JOBS = [
    (reports.IncrementalSummary, [read_archive], ["runs"], expected_reports),
    (reports.DailyQuotes, [], ["report_pages"], expected_quotes),
    (reports.ReportCatalog, [feeds_of], ["report_pages"], expected_catalog),
    (prices.LatestPrices, [], ["price_history"], expected_board),
    (prices.PriceAlerts, [], ["price_history"], expected_alerts),
    (fetches.FetchHealth, [], ["report_pages"], expected_health),
    (fetches.FetchSessions, [], ["report_pages"], expected_sessions),
    (
        fetches.AttachmentPairs,
        [feeds_of],
        ["report_pages", "workbooks"],
        expected_pairs,
    ),
]


def split_into_batches(rows: list[dict], n_batches: int) -> list[list[dict]]:
    """Split rows into batches by event time, assigning about 20% of them to a random batch."""
    rng = Random(2)
    batches = [[] for _ in range(n_batches)]
    ordered = sorted(
        rows,
        key=lambda row: row.get("fetched_at")
        or row.get("recorded_at")
        or row["launched_at"],
    )
    for index, row in enumerate(ordered):
        batches[
            (
                rng.randrange(n_batches)
                if rng.random() < 0.2
                else index * n_batches // len(rows)
            )
        ].append(row)
    return batches


@pytest.mark.parametrize(
    "job_class, readers, followed, expected", JOBS, ids=[job[0].name for job in JOBS]
)
def test_matches_batch_despite_reordering_and_crashes(
    spark, odd_dir, out_dir, job_class, readers, followed, expected
):
    static_inputs = [read(spark, odd_dir) for read in readers]
    table_batches = [
        [[], *split_into_batches(b.load_rows(odd_dir, table), 3), []]
        for table in followed
    ]
    for batch_id, batch_rows in enumerate(zip(*table_batches)):
        batch, *rest = (
            b.make_dataframe(spark, table, rows)
            for table, rows in zip(followed, batch_rows)
        )
        batch = batch.unionByName(rest[0], allowMissingColumns=True) if rest else batch
        try:
            with crash_at_commit(batch_id):
                job_class(spark, out_dir, *static_inputs).apply(batch, batch_id)
        except SimulatedCrash:
            pass
        job_class(spark, out_dir, *static_inputs).apply(batch, batch_id)
    assert expected(odd_dir)
    assert_rows(job_class(spark, out_dir, *static_inputs).result(), expected(odd_dir))


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes rows to a new Parquet file in the inbox and returns the inbox path."""
    file_ids = count()

    def _deliver(table: str, *rows: dict) -> str:
        folder = tmp_path / "inbox" / table
        folder.mkdir(parents=True, exist_ok=True)
        if rows:
            pq.write_table(
                b.arrow_table(table, list(rows)), folder / f"{next(file_ids)}.parquet"
            )
        return str(folder.parent)

    return _deliver


def test_late_arriving_older_run_does_not_overwrite_newer_run(
    spark, tables, deliver, out_dir
):
    older_run = b.run(2)
    newer_run = b.run(1, seconds=60)
    data_dir = tables(
        **b.union_tables(
            b.complete_run(older_run, low=100), b.complete_run(newer_run, low=200)
        )
    )
    for run in (newer_run, older_run):
        result = reports.incremental_summary(
            spark, data_dir, deliver("runs", run), out_dir
        )
        assert_rows(
            result.filter("ordinal = 0").select("run_id", "value"), [(1, 202.5)]
        )


def test_price_retractions_fall_back_to_earlier_dates_then_delete_row(
    spark, deliver, out_dir
):
    days = [date(2023, month, 3) for month in (1, 3, 5)]
    steps = [
        ([b.price_entry(n, day, float(n + 1)) for n, day in enumerate(days)], [(3.0,)]),
        ([b.price_entry(3, days[0], 9.0), b.price_entry(4, days[2], None)], [(2.0,)]),
        ([b.price_entry(5, days[1], 0.0)], [(9.0,)]),
        ([b.price_entry(6, days[0], None)], []),
    ]
    for rows, expected in steps:
        assert_rows(
            prices.stream_latest_prices(
                spark, deliver("price_history", *rows), out_dir
            ).select("price"),
            expected,
        )


def test_late_entry_retracts_alert_across_months(spark, deliver, out_dir):
    steps = [
        (1, 100.0, []),
        (6, 118.0, [(6, 1)]),
        (3, 109.0, []),
        (9, 50.0, [(9, 6)]),
        (5, 10.0, [(5, 3), (6, 5), (9, 6)]),
    ]
    for month, price, alerts in steps:
        inbox = deliver(
            "price_history", b.price_entry(month, date(2023, month, 1), price)
        )
        assert_rows(
            prices.stream_price_alerts(spark, inbox, out_dir).select(
                "entry_id", "previous_entry_id"
            ),
            alerts,
        )


def test_late_capture_merges_sessions_across_month_boundary(spark, deliver, out_dir):
    run = b.run(1, date(2024, 1, 31), seconds=18 * 3600 - 200)
    first, middle, last = (b.capture(n, "", by=run, seconds=300 * n) for n in range(3))
    assert (
        fetches.stream_fetch_sessions(
            spark, deliver("report_pages", first, last), out_dir
        ).count()
        == 2
    )
    merged = fetches.stream_fetch_sessions(
        spark, deliver("report_pages", middle, last), out_dir
    )
    assert_rows(merged, [(1, first["fetched_at"], last["fetched_at"], 3, 0, 0)])


def test_download_after_midnight_joins_page_from_previous_day(
    spark, tables, deliver, out_dir
):
    run = b.run(1, date(2024, 1, 31), seconds=18 * 3600 - 200)
    url = f"{b.SITE}/t.xlsx"
    data_dir = tables()
    deliver("workbooks")
    inbox = deliver(
        "report_pages", b.capture(5, b.link("/t.xlsx", ""), by=run, seconds=0)
    )
    assert_rows(
        fetches.stream_attachment_pairs(spark, data_dir, inbox, out_dir),
        [(5, None, 1, url, None)],
    )
    deliver(
        "workbooks",
        *(b.download(delay, None, url, run, seconds=delay) for delay in (600, 601)),
    )
    assert_rows(
        fetches.stream_attachment_pairs(spark, data_dir, inbox, out_dir),
        [(5, 600, 1, url, 200)],
    )


def test_wrong_table_in_inbox_raises_schema_mismatch(spark, deliver, out_dir):
    inbox = deliver("report_pages")
    pq.write_table(
        b.arrow_table("runs", [b.run(1)]), Path(inbox, "report_pages", "runs.parquet")
    )
    with pytest.raises(SchemaMismatch):
        fetches.stream_fetch_health(spark, inbox, out_dir)
