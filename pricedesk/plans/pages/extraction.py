"""Jobs that extract text, links, dates and prices from every captured page, whether or not a run selected it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators import pages
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sources.tables import read_table


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each capture to plain text, with one text node per line."""
    return pages.html_to_text(read_table(spark, data_dir, "report_pages"))


def extract_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL and text of each capture's links in document order."""
    return pages.extract_anchors(read_table(spark, data_dir, "report_pages"))


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each captured report's publication date in a normalized format."""
    return pages.extract_report_dates(read_table(spark, data_dir, "report_pages"))


def parse_range_lines(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Parse the low-to-high quote lines in the product's section of each captured report."""
    return pages.parse_range_lines(read_table(spark, data_dir, "report_pages"), rules)


def all_product_quotes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract per-gallon and per-ton quotes for every product in the captured reports."""
    return pages.all_product_quotes(read_table(spark, data_dir, "report_pages"), rules)


def first_price_match(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the contract price from each captured notice's text, in dollars as printed and in cents."""
    return pages.extract_contract_prices(
        read_table(spark, data_dir, "report_pages"), rules
    )


def latest_issue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the weekly issues on each search page, with the latest issue or its reissue first."""
    return pages.rank_weekly_issues(read_table(spark, data_dir, "report_pages"), rules)


def first_attachment(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the first workbook link from each captured report."""
    captures = read_table(spark, data_dir, "report_pages")
    feeds = read_table(spark, data_dir, "feeds")
    return pages.first_attachment(captures, feeds, rules).drop("run_id", "fetched_at")


def web_page_text_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text, link count and first usable link of each page in a generic web archive."""
    return pages.extract_text_and_links(read_table(spark, data_dir, "pages"), "page_id")
