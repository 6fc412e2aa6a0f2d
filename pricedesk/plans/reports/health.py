"""Report monitoring jobs: success rates, revisions, wording changes and spot checks.

Pass the ``readings_dir`` of the job that published a report to avoid extracting its prices again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators import diagnosis, report_health, summary
from pricedesk.operators.discovery import MONTHLY, filter_due_fetches
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sinks.readings import reader
from pricedesk.sources.archive import read_archive, read_page_inputs
from pricedesk.sources.tables import read_table


def extraction_health(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    readings_dir: str | None = None,
) -> DataFrame:
    """Compute extraction success rates by cadence, month and feed, with subtotals."""
    return report_health.summarize_extraction_health(
        _load_summary_lines(spark, data_dir, rules, readings_dir)
    )


def explain_missing_prices(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    readings_dir: str | None = None,
) -> DataFrame:
    """Identify the failed step and the capture or download to inspect for each summary line without a price."""
    runs = read_table(spark, data_dir, "runs")
    archive = read_archive(spark, data_dir)
    report_traces = summary.trace_reports(
        runs, archive.feeds, reader(readings_dir)(archive, rules), rules
    )
    return diagnosis.explain_missing_prices(report_traces, archive)


def discovery_retries(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each run's link discovery attempts and check them against the retry policy."""
    runs = read_table(spark, data_dir, "runs")
    pages = read_table(spark, data_dir, "report_pages")
    return diagnosis.audit_discovery_retries(runs, pages, rules)


def hand_check_sample(
    spark: SparkSession,
    data_dir: str,
    per_group: int = 5,
    rules: Rules = DEFAULT_RULES,
    readings_dir: str | None = None,
) -> DataFrame:
    """Return a deterministic sample of summary lines with their source links for manual review."""
    return report_health.sample_for_manual_review(
        _load_summary_lines(spark, data_dir, rules, readings_dir), per_group
    )


def weekly_price_revisions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the weekly price in Friday's and Monday's reports to find revisions caused by reissues."""
    workbooks = read_table(spark, data_dir, "workbooks")
    weekly_prices = summary.weekly_price(
        *read_page_inputs(spark, data_dir), workbooks, rules
    )
    return report_health.find_weekly_price_revisions(weekly_prices)


def wording_changes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the phrases that precede dollar amounts in monthly notices where price extraction failed."""
    runs, feeds, pages = read_page_inputs(spark, data_dir)
    pages = filter_due_fetches(pages, runs, MONTHLY, rules)
    return report_health.wording_changes(
        summary.get_cadence_links(runs, feeds, pages, MONTHLY, rules), pages, rules
    )


def _load_summary_lines(
    spark: SparkSession, data_dir: str, rules: Rules, readings_dir: str | None
) -> DataFrame:
    runs = read_table(spark, data_dir, "runs")
    archive = read_archive(spark, data_dir)
    return summary.price_summary(runs, archive, rules, reader(readings_dir))
