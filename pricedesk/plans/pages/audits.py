"""Data quality audits of publisher pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators import page_audits
from pricedesk.operators.pages import all_product_quotes
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sinks.tables import write_table
from pricedesk.sources.tables import read_table
from pricedesk.workspace import new_scratch_path


def missing_issues(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find gaps in each feed's weekly issue numbers."""
    return page_audits.missing_issues(
        read_table(spark, data_dir, "report_pages"), rules
    )


def listing_order_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that the first daily link in each listing is the latest, as runs assume."""
    return page_audits.listing_order_audit(
        read_table(spark, data_dir, "report_pages"), rules
    )


def silent_page_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reports whose text changed between two fetches of the same URL."""
    return page_audits.silent_page_edits(read_table(spark, data_dir, "report_pages"))


def delivery_month_check(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check that the lines used for the current and next two delivery months are labelled with those months."""
    return page_audits.delivery_month_check(
        read_table(spark, data_dir, "report_pages"), rules
    )


def unit_conversion_check(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.01,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each per-gallon quote with the same report's per-ton quote to catch a misprint in either."""
    quotes = all_product_quotes(read_table(spark, data_dir, "report_pages"), rules)
    return page_audits.unit_conversion_check(quotes, tolerance)


def approx_distinct_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of linked documents per month and overall from persisted daily sketches."""
    sketches = page_audits.build_daily_link_sketches(
        read_table(spark, data_dir, "report_pages")
    )
    stored_sketches = write_table(
        sketches, f"{out_dir or new_scratch_path(spark, 'links')}/link_sketches"
    )
    return page_audits.estimate_distinct_links_by_period(stored_sketches)


def frequent_link_titles(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the most frequent link titles on listing pages, to detect renamed or new publications."""
    return page_audits.frequent_link_titles(
        read_table(spark, data_dir, "report_pages"), share
    )
