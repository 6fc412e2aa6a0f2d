"""Table-driven tests for the date, number, quote, link selection and calendar functions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pricedesk import DEFAULT_RULES, Rules
from pricedesk.functions import calendars, dates, links, markup, numbers, quotes
from pricedesk.operators.report_health import phrases_before_amounts
from tests import brute_force
from tests.builders import WEEKLY_TITLE, evaluate, link, page

OPENING = "Benzene (Houston, TX basis)\nCents per gallon\n"
CLOSING = "\nUSD per metric ton (converted)"


def assert_cases(spark, function, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, function, list(cases), data_type))) == cases


def test_normalize_date(spark):
    cases = {
        "5 JAN 2024": "20240105",
        "5\xa0jan\n\n2024": "20240105",
        "2024-01-04 00:00:00": "20240104",
        "2023-12-01, updated 5 Jan 2024": "20240105",
        "31 Feb 2024 or 2024-03-01": "20240301",
        "123 Jan 2024": "20240123",
        "10 and 2024, then 5 Jan 2024": "10 and 202",
        "5 January 2024": "5 January ",
        "2024-02-30 or 2024-03-01": "2024-02-30",
        "1 Jan 0000 or 0000-01-01": "1 Jan 0000",
        "📈" * 12: "📈" * 10,
        "": "",
        None: None,
    }
    assert_cases(spark, dates.normalize_date, cases)


def test_parse_date_key_is_strict(spark):
    cases = {
        "20240229": date(2024, 2, 29),
        "20230229": None,
        "20240229\n": None,
        "2024029": None,
        "00000101": None,
    }
    assert_cases(spark, dates.parse_date_key, cases)


def test_timestamp_functions_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 59, 59, 999999)
    assert_cases(
        spark,
        dates.hour_start,
        {dst_gap_time: datetime(2024, 3, 10, 2)},
        "timestamp_ntz",
    )
    timestamps = [dst_gap_time + timedelta(hours=hours) for hours in (-1, 0, 1)]
    first_bucket, *later_buckets = evaluate(
        spark, lambda ts: dates.time_bucket(ts, 3600), timestamps, "timestamp_ntz"
    )
    assert later_buckets == [first_bucket + 1, first_bucket + 2]


def test_calendar_matches_brute_force_over_28_year_cycle(spark):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(10_227)]
    actual = evaluate(
        spark,
        lambda day: F.array(
            calendars.weekly_reference_date(day), calendars.monthly_reference_date(day)
        ),
        days,
        "date",
    )
    assert actual == [
        [periods.get("weekly"), periods.get("monthly")]
        for periods in map(brute_force.periods, days)
    ]


def test_cell_number(spark):
    invalid_cases = dict.fromkeys(
        ["1,316", "316f", "1d", "NaN", "Infinity", "1_0", "0x10", "٣", "", ".", None]
    )
    assert_cases(
        spark,
        numbers.cell_number,
        {"310": 310.0, "\xa0+3.1e2\n": 310.0, "-.5": -0.5, "5.": 5.0} | invalid_cases,
    )


def test_integer_key(spark):
    cases = {
        " 20240105\t": 20240105,
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
    }
    assert_cases(spark, numbers.integer_key, cases)


def test_price_formatting(spark):
    cases = {
        312.25: "312.3",
        0.15: "0.2",
        -0.25: "-0.3",
        -0.04: "0.0",
        1e-9: "0.0",
        1e40: f"1{'0' * 40}.0",
        None: "N/A",
    }
    assert_cases(
        spark,
        lambda price: numbers.fill_missing(numbers.format_fixed_decimal(price, 1)),
        cases | {1e999: "N/A"},
        "double",
    )
    assert_cases(
        spark,
        numbers.plain_decimal,
        {310.0: "310", 310.5: "310.5", 0.0: "0", 20240100.0: "20240100"},
        "double",
    )


def test_block_quotes(spark):
    cases = {
        f"{OPENING} May 1,000 to 1,010.5 fob\nnone\nJune 3 to 2{CLOSING}": [
            ("May", 1000.0, 1010.5),
            ("June", 3.0, 2.0),
        ],
        f"{OPENING}May 1 TO 2\nMay-24 1 to 2\nMay\n1 to 2{CLOSING}": [],
        f"{OPENING}May 1.2.3 to 315.00.{CLOSING}": [("May", None, None)],
        f"{OPENING}May 1 to 2": [],
        f"BENZENE\n(houston,TX basis)\nToluene\nCENTS PER GALLON May 1 to 2{CLOSING}": [
            ("May", 1.0, 2.0)
        ],
        f"Cents per gallon\nMay 1 to 2{CLOSING}\n{OPENING}": [],
    }
    assert_cases(spark, lambda text: quotes.block_quotes(text, DEFAULT_RULES), cases)


def test_first_price_match(spark):
    cases = {
        "average value of $3.10 per gallon, settlement price of $3.45 per gallon": (
            "settlement",
            "3.45",
            345.0,
        ),
        "AVERAGE VALUE OF\n$4.35\nPER GALLON": ("average", "4.35", 435.0),
        "settlement price of $3.12345 per gallon": ("settlement", "3.12345", 312.35),
        "settlement price of $3.1234499999 per gallon": (
            "settlement",
            "3.1234499999",
            312.34,
        ),
        "settlement price of$0per gallon": ("settlement", "0", 0.0),
        "settlement price of $ 3.45 per gallon": None,
        "settlement price of $1,003.45 per gallon": None,
        "settlement price of $3.45 per\ngallon": None,
    }
    assert_cases(
        spark, lambda text: quotes.first_price_match(text, DEFAULT_RULES), cases
    )


def test_phrases_before_amounts(spark):
    cases = {
        "$1 An agreed\nLevel of US$ 2, $3 or $x": ["", "level of us", "level of us"],
        "at $5": ["at"],
        "none": [],
    }
    assert_cases(spark, phrases_before_amounts, cases)


def test_rank_issues(spark):
    hits = {
        "Issue 99": "/99",
        "Issue 100": "/100",
        "ISSUE100 (Revised)": "/100a",
        "Issue 100 Reissue": "/100b",
        "Issue 101": None,
        "Issue 102": "",
        "Reissue 2 of Issue 900": "/900",
        "Archive": "/all",
        f"Issue {2**63}": "/huge",
        "Issue 1": "/1",
        "Issue 500": "/eleventh",
    }
    html = page(
        link("/other", "Outlook Issue 999"),
        *(link(href, f"{WEEKLY_TITLE} {text}") for text, href in hits.items()),
    )
    expected_order = ["/100a", "/100b", "/100", "/99", "/900", "/1", "/all", "/huge"]
    assert_cases(
        spark,
        lambda html_col: links.rank_issues(
            markup.page_links(html_col), DEFAULT_RULES
        ).href,
        {html: expected_order},
    )


def test_absolute_url(spark):
    cases = {
        "/a": "https://s/a",
        "//h/a": "https://s//h/a",
        "a/b": "a/b",
        "": None,
        None: None,
    }
    assert_cases(
        spark, lambda href: links.absolute_url(href, F.lit("https://s")), cases
    )


@pytest.mark.parametrize(
    "fields", [{"header_rows": 0}, {"price_phrases": ()}, {"price_phrases": "price of"}]
)
def test_rejects_invalid_rules(fields):
    with pytest.raises(ValueError):
        Rules(**fields)


def test_large_prices_are_formatted_with_shortest_round_trip_digits(spark):
    cases = {
        1e23: "1" + "0" * 23 + ".0",
        -2e23: "-2" + "0" * 23 + ".0",
        2.0**60: "1152921504606847000.0",
    }
    assert_cases(
        spark, lambda price: numbers.format_fixed_decimal(price, 1), cases, "double"
    )
