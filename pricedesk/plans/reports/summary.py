"""Jobs that extract each run's links and prices from captured pages and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators import discovery, summary
from pricedesk.operators.readings import parse_index_pages
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sinks.readings import reader
from pricedesk.sources.archive import read_archive, read_page_inputs
from pricedesk.sources.tables import read_table


def price_summary(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    readings_dir: str | None = None,
) -> DataFrame:
    """Build the full report: three to five marker prices per run, each with its dates and a status.

    Jobs that share a ``readings_dir`` reuse cached results, so each page and workbook is parsed only once.
    """
    runs = read_table(spark, data_dir, "runs")
    archive = read_archive(spark, data_dir)
    return summary.price_summary(runs, archive, rules, reader(readings_dir)).select(
        *summary.SUMMARY_COLUMNS
    )


def discover_reports(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the daily, weekly and monthly report links available to each run, whether or not they are due."""
    runs, feeds, pages = read_page_inputs(spark, data_dir)
    return discovery.discover_reports(
        runs, feeds, parse_index_pages(pages, rules)
    ).drop("launched_at")


def source_manifest(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the source link of each due report so that readers can verify prices manually."""
    runs, feeds, pages = read_page_inputs(spark, data_dir)
    due_links = discovery.filter_due_links(
        discovery.discover_reports(runs, feeds, parse_index_pages(pages, rules)), rules
    )
    return discovery.build_source_manifest(due_links).drop("launched_at", "cadence")


def follow_links(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the fetch outcome of each due link to show which pages must be refetched."""
    pages = read_table(spark, data_dir, "report_pages")
    return discovery.summarize_fetch_outcomes(
        source_manifest(spark, data_dir, rules), pages
    )


def daily_prices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract midpoint prices for the current and next two delivery months from each run's daily report."""
    return summary.daily_prices(*read_page_inputs(spark, data_dir), rules).drop(
        "launched_at", "url"
    )


def weekly_price(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the spot midpoint from the latest weekly issue's workbook for Monday and Friday runs."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return summary.weekly_price(
        *read_page_inputs(spark, data_dir), workbooks, rules
    ).drop("launched_at", "url")


def monthly_price(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the contract price in cents per gallon for runs near a month boundary."""
    return summary.monthly_price(*read_page_inputs(spark, data_dir), rules).drop(
        "launched_at", "url"
    )
