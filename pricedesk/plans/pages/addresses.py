"""Jobs that resolve report URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators import addresses
from pricedesk.plans.reports.summary import source_manifest
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sources.tables import read_table


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each checked URL to its final target, or flag it as a redirect loop."""
    return addresses.resolve_redirects(read_table(spark, data_dir, "redirects"))


def repair_source_links(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the source links of past reports with their current redirect targets."""
    return addresses.repair_source_links(
        source_manifest(spark, data_dir, rules), resolve_redirects(spark, data_dir)
    )


def edition_chains(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find how far back each report's chain of previous editions is captured, and which URL to fetch next."""
    pages = read_table(spark, data_dir, "report_pages")
    feeds = read_table(spark, data_dir, "feeds")
    return addresses.edition_chains(pages, feeds, rules)
