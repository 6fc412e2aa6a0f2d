"""Discover each run's report links and join them to the run's captures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedesk.functions.calendars import monthly_reference_date, weekly_reference_date
from pricedesk.functions.links import absolute_url
from pricedesk.operators.latest import CAPTURE_ORDER, get_latest_records
from pricedesk.operators.pages import (
    LISTING,
    REPORT,
    SEARCH,
    fetch_failed,
    filter_by_role,
    select_per_capture,
    with_site_root,
)
from pricedesk.operators.sieve import apply_bloom_filter
from pricedesk.rules import Rules

DAILY, WEEKLY, MONTHLY = CADENCES = ("daily", "weekly", "monthly")
RUN_COLUMNS = ("run_id", "feed_id", "run_date", "launched_at")

PAGE_ROLE_BY_CADENCE = {DAILY: LISTING, WEEKLY: SEARCH, MONTHLY: LISTING}


def by_cadence(exprs: Mapping[str, Column]) -> Column:
    """Select the expression that matches the row's ``cadence``."""
    return F.coalesce(
        *(F.when(F.col("cadence") == cadence, expr) for cadence, expr in exprs.items())
    )


def deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Return one row per ``run_id``."""
    return runs.select(*RUN_COLUMNS).dropDuplicates(["run_id"])


def discover_reports(
    runs: DataFrame,
    feeds: DataFrame,
    index_pages: DataFrame,
    cadences: Sequence[str] = CADENCES,
) -> DataFrame:
    """Return one row per run and cadence with the ``url`` from the run's latest listing or search capture.

    ``index_pages`` is the output of ``parse_index_pages``. Runs with no capture or matching link are retained.
    """

    def latest_href(cadence: str) -> Column:
        sort_key = F.when(
            F.col("role") == PAGE_ROLE_BY_CADENCE[cadence], F.struct(*CAPTURE_ORDER)
        )
        return F.max_by(f"{cadence}_href", sort_key).alias(cadence)

    runs_with_root = with_site_root(deduplicate_runs(runs), feeds, "run_id")
    hrefs = runs_with_root.join(
        index_pages.groupBy("run_id").agg(*map(latest_href, cadences)), "run_id", "left"
    )
    unpivoted = hrefs.unpivot(
        [*RUN_COLUMNS, "site_root"], list(cadences), "cadence", "href"
    )
    return unpivoted.select(
        *RUN_COLUMNS,
        "cadence",
        absolute_url(F.col("href"), F.col("site_root")).alias("url"),
    )


def filter_due_links(links: DataFrame, rules: Rules) -> DataFrame:
    """Keep links whose cadence is due on the run date, and add the calendar ``period`` they cover."""
    return links.withColumn("period", by_cadence(_periods_by_cadence(rules))).filter(
        F.col("period").isNotNull()
    )


def filter_due_fetches(
    fetches: DataFrame, runs: DataFrame, cadence: str, rules: Rules
) -> DataFrame:
    """Before parsing, filter out captures or downloads from runs for which the cadence is not due.

    Filtering on the fetch's own date needs no join. A fetcher may log a different date than its run, so the few due
    runs with mismatched dates are looked up using only key columns, and a Bloom filter retains their fetches. The
    documents are scanned once and never shuffled, and evaluation is fully lazy.
    """
    if cadence == DAILY:
        return fetches
    is_due = _periods_by_cadence(rules)[cadence].isNotNull()
    mismatched_runs = (
        fetches.filter(~is_due)
        .select("run_id")
        .distinct()
        .join(runs.filter(is_due), "run_id", "left_semi")
    )
    return apply_bloom_filter(fetches, mismatched_runs, "run_id", also=is_due)


def _periods_by_cadence(rules: Rules) -> dict[str, Column]:
    return {
        DAILY: F.col("run_date"),
        WEEKLY: weekly_reference_date("run_date", rules),
        MONTHLY: monthly_reference_date("run_date", rules),
    }


def source_ordinal() -> Column:
    """Return the position of the row's cadence in a report's source list."""
    return by_cadence(
        {cadence: F.lit(ordinal) for ordinal, cadence in enumerate(CADENCES)}
    )


def source_category() -> Column:
    """Return the label for the row's cadence in a report's source list."""
    return by_cadence({cadence: F.lit(cadence.capitalize()) for cadence in CADENCES})


def build_source_manifest(due_links: DataFrame) -> DataFrame:
    """Build a report's numbered source list from its due links."""
    return due_links.select(
        *RUN_COLUMNS,
        source_ordinal().alias("ordinal"),
        source_category().alias("category"),
        "cadence",
        "url",
    )


def follow_links(links: DataFrame, reports: DataFrame) -> DataFrame:
    """Left join each link to its latest capture in the same run, whether or not the fetch succeeded.

    ``feed_id`` comes from the run, regardless of the value logged by the fetcher.
    """
    return links.join(
        get_latest_records(reports.drop("feed_id"), ("run_id", "url"), CAPTURE_ORDER),
        ["run_id", "url"],
        "left",
    )


def summarize_fetch_outcomes(sources: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the fetch attempt count and latest outcome for each source link."""
    reports = filter_by_role(pages, REPORT).withColumn("failed", fetch_failed())
    fetches = select_per_capture(
        reports, "run_id", "url", "fetched_at", "status", "failed"
    )
    fetch_stats = fetches.groupBy("run_id", "url").agg(
        F.count("*").cast("int").alias("attempts"),
        F.max(F.struct(*CAPTURE_ORDER, "status", "failed")).alias("last"),
    )
    outcome = (
        F.when(F.col("url").isNull(), "no_link")
        .when(F.col("last").isNull(), "not_captured")
        .when(F.col("last.failed"), "failed")
        .otherwise("fetched")
    )
    return sources.join(fetch_stats, ["run_id", "url"], "left").select(
        "run_id",
        "category",
        "url",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "last.capture_id",
        F.col("last.status").alias("http_status"),
        outcome.alias("outcome"),
    )
