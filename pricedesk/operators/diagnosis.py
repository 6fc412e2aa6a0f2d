"""Diagnose missing prices and audit fetcher retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions.columns import first_matching_case, is_true
from pricedesk.functions.dates import seconds_interval
from pricedesk.operators.discovery import (
    DAILY,
    MONTHLY,
    PAGE_ROLE_BY_CADENCE,
    WEEKLY,
    by_cadence,
    deduplicate_runs,
)
from pricedesk.operators.latest import CAPTURE_ORDER, get_latest_records
from pricedesk.operators.pages import (
    HTTP_OK,
    LISTING,
    SEARCH,
    fetch_failed,
    filter_ok_status,
    filter_by_role,
    select_per_capture,
)
from pricedesk.operators.readings import parse_index_pages
from pricedesk.operators.summary import OK, attach_markers
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sources.archive import Archive
from pricedesk.sources.xlsx import inspect_files

# Fetcher retry policy: the maximum number of discovery attempts and the linear backoff per failure.
MAX_ATTEMPTS = 5
BACKOFF_SECONDS = 5


def explain_missing_prices(traced_reports: DataFrame, archive: Archive) -> DataFrame:
    """Return each summary row without a price and the first step that failed, given ``trace_reports`` output.

    ``capture_id`` identifies the report capture, falling back to the listing or search page scanned for its link.
    """
    extraction_failure = by_cadence(
        {
            DAILY: first_matching_case(
                bad_number=F.col("malformed"),
                no_quotes=F.array_size("means") == 0,
                too_few_quotes=F.lit(True),
            ),
            WEEKLY: first_matching_case(
                no_attachment=F.col("attachment_url").isNull(),
                not_downloaded=F.col("download_id").isNull(),
                download_failed=~F.col("download_status").eqNullSafe(HTTP_OK),
                unreadable_file=F.col("problem").isNotNull(),
                no_price_column=F.col("spot_row").isNull(),
                last_row_unpriced=F.lit(True),
            ),
            MONTHLY: F.lit("no_price_phrase"),
        }
    )
    no_link = F.col("url").isNull()
    fetch_failure = first_matching_case(
        index_not_captured=F.col("index_id").isNull(),
        index_fetch_failed=no_link & F.col("index_failed"),
        no_link=no_link,
        not_captured=F.col("capture_id").isNull(),
        fetch_failed=F.col("fetch_failed"),
    )
    index_pages = filter_by_role(archive.pages, LISTING, SEARCH).withColumn(
        "index_failed", fetch_failed()
    )
    index_pages = get_latest_records(
        index_pages, ["run_id", "role"], CAPTURE_ORDER
    ).withColumnRenamed("capture_id", "index_id")
    files = inspect_files(
        filter_ok_status(archive.workbooks).select("run_id", "download_id", "content")
    )
    missing_prices = (
        attach_markers(traced_reports, archive.markers)
        .filter(F.col("status") != OK)
        .withColumn(
            "role",
            by_cadence(
                {cadence: F.lit(role) for cadence, role in PAGE_ROLE_BY_CADENCE.items()}
            ),
        )
        .join(
            index_pages.select("run_id", "role", "index_id", "index_failed"),
            ["run_id", "role"],
            "left",
        )
        .join(
            files.select("run_id", "download_id", "problem").dropna().distinct(),
            ["run_id", "download_id"],
            "left",
        )
    )
    reason = F.coalesce(fetch_failure, extraction_failure).alias("reason")
    detail_cols = (
        "url",
        F.coalesce("capture_id", "index_id").alias("capture_id"),
        "download_id",
        "problem",
    )
    return missing_prices.select(
        "run_id", "feed_id", "run_date", "ordinal", "cadence", reason, *detail_cols
    )


def audit_discovery_retries(
    runs: DataFrame, pages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each run's link discovery attempt count, outcome and retry policy violations.

    An attempt is a listing page followed by a search page, or either one alone. Regardless of HTTP status, a listing
    fails unless it links to both the daily and monthly reports, and a search page fails unless it links to the weekly
    report. A run succeeds if its last page of each role did; if a role was never fetched, all attempts count as
    failed. ``hasty`` is true if any attempt started before the backoff for the preceding attempts had elapsed.
    """
    is_listing = F.col("role") == LISTING
    run_window = Window.partitionBy("run_id").orderBy(*CAPTURE_ORDER)
    has_daily, has_weekly, has_monthly = (
        F.col(f"{cadence}_href") != "" for cadence in (DAILY, WEEKLY, MONTHLY)
    )
    failed = ~is_true(F.when(is_listing, has_daily & has_monthly).otherwise(has_weekly))
    captures = select_per_capture(
        parse_index_pages(pages, rules),
        "run_id",
        "role",
        "fetched_at",
        failed.alias("failed"),
    )
    backoff = (F.col("attempt") - 1) * seconds_interval(BACKOFF_SECONDS)
    with_attempts = (
        captures.withColumn(
            "opens", is_listing | ~is_true(F.lag(is_listing).over(run_window))
        )
        .withColumn("attempt", F.count_if("opens").over(run_window))
        .withColumn(
            "early",
            F.col("opens")
            & (F.col("fetched_at") < F.lag("fetched_at").over(run_window) + backoff),
        )
    )
    last_listing_failed, last_search_failed = (
        F.max_by("failed", F.when(has_role, F.col("attempt")))
        for has_role in (is_listing, ~is_listing)
    )
    is_role_missing = last_listing_failed.isNull() | last_search_failed.isNull()
    n_failures = F.count_distinct(F.when(F.col("failed"), F.col("attempt")))
    retry_stats = with_attempts.groupBy("run_id").agg(
        F.max("attempt").alias("attempts"),
        F.when(is_role_missing, F.max("attempt"))
        .otherwise(n_failures)
        .alias("failures"),
        (F.max("fetched_at") - F.min("fetched_at"))
        .cast("bigint")
        .alias("seconds_spent"),
        (is_role_missing | last_listing_failed | last_search_failed).alias(
            "last_failed"
        ),
        F.bool_or("early").alias("early"),
    )
    n_attempts = F.col("attempts")
    outcome = first_matching_case(
        never_tried=n_attempts == 0,
        gave_up=F.col("last_failed") & (n_attempts >= MAX_ATTEMPTS),
        stopped_early=F.col("last_failed"),
        recovered=F.col("failures") > 0,
        clean=F.lit(True),
    )
    runs_with_stats = (
        deduplicate_runs(runs)
        .join(retry_stats, "run_id", "left")
        .fillna(0, ["attempts", "failures", "seconds_spent"])
    )
    audit_cols = {
        "outcome": outcome,
        "over_limit": n_attempts > MAX_ATTEMPTS,
        "hasty": is_true(F.col("early")),
    }
    return runs_with_stats.withColumns(audit_cols).drop(
        "launched_at", "last_failed", "early"
    )
