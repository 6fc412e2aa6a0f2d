"""Tests for report publishing: tables, workbooks, email tables, backfills and the price book."""

import re
import zipfile
from datetime import date
from html import escape
from pathlib import Path

import pytest

from pricedesk.operators.mail import format_address_headers
from pricedesk.plans.prices import bookkeeping
from pricedesk.plans.reports import reruns
from pricedesk.sinks.price_csv import read_price_csv
from pricedesk.sources.tables import read_table
from tests import brute_force
from tests import builders as b
from tests.brute_force import group_rows, select_columns
from tests.comparing import assert_rows, collect_sorted_rows, stated
from tests.faults import SimulatedCrash, crash_at_commit


def expected_published_rows(data_dir: str, columns: list[str]) -> list[tuple]:
    return select_columns(
        [
            row | {"source_url": row["url"]}
            for row in brute_force.compute_current_summary(data_dir)
        ],
        columns,
    )


def test_format_address_headers_rejects_header_injection():
    with pytest.raises(ValueError):
        format_address_headers("a@example.com", "b@example.com\nBcc: c@example.com")


def test_backfill_resumes_after_mid_month_crash(spark, odd_dir, out_dir):
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        reruns.resume_backfill(spark, odd_dir, out_dir)
    assert {day[:7] for day in reruns.run_summaries(spark, out_dir).notes} == {
        "2023-12"
    }

    result = reruns.resume_backfill(spark, odd_dir, out_dir)
    table = reruns.run_summaries(spark, out_dir)
    summary_rows = brute_force.summary(odd_dir)
    assert table.version == len(group_rows(summary_rows, "month"))
    assert_rows(table.read(), select_columns(summary_rows, table.schema.names))
    expected = []
    for key, day_rows in group_rows(summary_rows, "feed_id", "run_date").items():
        values = [row["value"] for row in day_rows if row["status"] == "ok"]
        expected.append(
            (
                *key,
                len(group_rows(day_rows, "run_id")),
                len(day_rows),
                len(values),
                sum(values) if values else None,
            )
        )
    assert_rows(result, expected)


def test_backfill_reprocesses_partially_covered_month(spark, tables, out_dir):
    data_dir = tables(runs=[b.run(1), b.run(2, date(2024, 1, 17))])
    assert_rows(
        reruns.resume_backfill(spark, data_dir, out_dir, last=date(2024, 1, 10)).select(
            "n_rows"
        ),
        [(5,)],
    )
    assert_rows(
        reruns.resume_backfill(spark, data_dir, out_dir).select("n_rows"), [(5,), (3,)]
    )


def test_reprocess_late_captures(spark, data_dir, out_dir):
    key_cols = ("run_id", "feed_id", "run_date", "ordinal")
    compare_cols = ("value", "actual_date", "status")
    expected = [
        (
            *map(old.get, key_cols),
            *(row[name] for name in compare_cols for row in (old, new)),
        )
        for old, new in zip(
            brute_force.summary(data_dir, 3600), brute_force.summary(data_dir)
        )
        if any(old[name] != new[name] for name in compare_cols)
    ]
    assert expected
    assert_rows(reruns.reprocess_late_captures(spark, data_dir, out_dir), expected)
    table = reruns.run_summaries(spark, out_dir)
    assert_rows(
        table.read(), select_columns(brute_force.summary(data_dir), table.schema.names)
    )


def test_merge_price_history_upserts_and_is_idempotent(spark, data_dir, out_dir):
    key_cols = ["feed_id", "run_date", "ordinal"]
    date_cols = ["reference_date", "actual_date"]
    current_rows = collect_sorted_rows(
        stated("standing_entries", data_dir), *key_cols, "price", *date_cols
    )
    expected = {row[:3]: (*row, "kept") for row in current_rows}
    for change in select_columns(
        brute_force.compute_current_summary(data_dir), [*key_cols, "value", *date_cols]
    ):
        if change[:3] not in expected or change[3] is not None:
            expected[change[:3]] = (
                *change,
                "updated" if change[:3] in expected else "inserted",
            )
    assert_rows(
        bookkeeping.merge_price_history(spark, data_dir, out_dir), expected.values()
    )
    rerun_df = bookkeeping.merge_price_history(spark, data_dir, out_dir)
    assert_rows(rerun_df.drop("action"), [row[:-1] for row in expected.values()])
    assert rerun_df.filter("action = 'inserted'").isEmpty()


def test_csv_export_overwrites_previous_export(spark, tables, out_dir):
    bookkeeping.price_csv_round_trip(
        spark, tables(price_history=[b.price_entry(1, date(2023, 5, 1), 1.0)]), out_dir
    )
    texts = [
        "\r",
        "\n",
        '"',
        '""',
        " ",
        "\0",
        "#",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "null",
        "\\N",
        '\\"',
        "a\rb",
    ]
    rows = [
        b.price_entry(n, b.FRIDAY, 0.1 + 0.2, n, reference_date=text, actual_date=text)
        for n, text in enumerate(texts)
    ]
    result = bookkeeping.price_csv_round_trip(
        spark, tables(price_history=rows), out_dir
    )
    actual = collect_sorted_rows(
        result, "ordinal", "price", "reference_date", "actual_date"
    )
    assert actual == [(n, 0.1 + 0.2, text, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    "record", ["1,2024-01-05,0,m,q,cheap,,", "1,someday,0,m,q,1.5,,", "1,2024-01-05"]
)
def test_read_price_csv_raises_on_malformed_record(spark, tables, out_dir, record):
    bookkeeping.price_csv_round_trip(
        spark, tables(price_history=[b.price_entry(1, b.FRIDAY, None)]), out_dir
    )
    [csv_path] = Path(out_dir).rglob("*.csv")
    assert csv_path.read_text(encoding="utf-8").endswith(",N/A,,\n")
    csv_path.with_name("edited.csv").write_bytes(
        csv_path.read_bytes() + f"{record}\n".encode()
    )
    with pytest.raises(Exception, match="(?i)malformed"):
        read_price_csv(spark, out_dir).collect()
