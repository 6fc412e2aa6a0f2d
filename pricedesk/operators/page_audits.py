"""Data quality checks for the report's assumptions: link order, issue numbers, month labels, units and URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.functions import links
from pricedesk.functions.calendars import month_start
from pricedesk.functions.columns import is_true
from pricedesk.functions.dates import find_date, month_number
from pricedesk.functions.entities import with_decoded_columns
from pricedesk.functions.markup import (
    extract_link_elements,
    link_href,
    link_text,
    page_links,
)
from pricedesk.functions.quotes import block_quotes
from pricedesk.operators.latest import CAPTURE_ORDER
from pricedesk.operators.pages import (
    GALLON_UNIT,
    LISTING,
    REPORT,
    SEARCH,
    TON_UNIT,
    filter_ok_status,
    explode_quotes_with_tenor,
    filter_by_role,
    select_per_capture,
    with_text,
)
from pricedesk.operators.readings import DAILY_TENORS
from pricedesk.operators.skew import exact_median, salted_join, with_previous_row
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.workspace import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 KB.
_SKETCH_BITS = 14


def missing_issues(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find gaps in the weekly issue numbers listed on each feed's search pages."""
    titles = links.filter_by_title(page_links("html"), rules.weekly_title).text
    issues = F.transform(
        F.filter(titles, lambda title: ~links.is_reissue(title)), links.issue_number
    )
    searches = with_decoded_columns(filter_by_role(pages, SEARCH), issues=issues)
    # With a plain explode, Spark would first filter out pages without issues, parsing each page two more times.
    distinct_issues = (
        searches.select("feed_id", F.explode_outer("issues").alias("issue"))
        .filter("issue > 0")
        .distinct()
    )
    issue = F.col("issue")
    previous_issue = F.col("previous.issue")
    with_previous = with_previous_row(
        distinct_issues, ["feed_id"], ["issue"], ["issue"]
    )
    return with_previous.filter(issue - previous_issue > 1).select(
        "feed_id",
        (previous_issue + 1).alias("first_missing"),
        (issue - 1).alias("last_missing"),
        (issue - previous_issue - 1).alias("n_missing"),
    )


def listing_order_audit(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute how many days each listing's first daily link lags behind its newest one."""
    link_dates = F.transform(
        links.filter_by_title(page_links("html"), rules.daily_title),
        lambda link: F.struct(
            find_date(link.text).alias("date"), (-link.pos).alias("earliness")
        ),
    )
    listings = with_decoded_columns(filter_by_role(pages, LISTING), dated=link_dates)
    first_and_newest = select_per_capture(
        listings,
        links.first_link(F.col("dated")).alias("first"),
        F.array_max("dated").alias("newest"),
    )
    first, newest = F.col("first"), F.col("newest")
    return first_and_newest.filter(first.isNotNull()).select(
        "capture_id",
        (-first.earliness).alias("first_pos"),
        first.date.alias("first_date"),
        F.when(newest.date.isNotNull(), -newest.earliness).alias("newest_pos"),
        newest.date.alias("newest_date"),
        F.datediff(newest.date, first.date).alias("days_behind"),
    )


def silent_page_edits(pages: DataFrame) -> DataFrame:
    """Return the report captures whose text differs from the previous capture of the same URL.

    Texts are compared as arrays of 64-bit line hashes to reduce shuffle size.
    """
    line_hashes = F.when(
        F.col("text") != "",
        F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)),
    )
    reports = with_text(filter_ok_status(filter_by_role(pages, REPORT)))
    versions = select_per_capture(
        reports, "url", "fetched_at", line_hashes.alias("lines")
    ).dropna(subset="lines")
    with_previous = with_previous_row(
        versions, ["url"], CAPTURE_ORDER, ["capture_id", "lines"]
    )
    new_lines = F.col("lines")
    old_lines = F.col("previous.lines")
    return with_previous.filter(new_lines != old_lines).select(
        "capture_id",
        "url",
        F.col("previous.capture_id").alias("old_capture_id"),
        F.array_size(F.array_except(new_lines, old_lines)).alias("lines_added"),
        F.array_size(F.array_except(old_lines, new_lines)).alias("lines_removed"),
    )


def delivery_month_check(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each quote line used in the report, compare the month implied by its position with the month in its label."""
    text = F.col("text")
    used_quotes = F.slice(block_quotes(text, rules), 1, DAILY_TENORS)
    reports = select_per_capture(
        with_text(filter_by_role(pages, REPORT)),
        month_start(find_date(text)).alias("month"),
        used_quotes.alias("quotes"),
    )
    # A report may still quote the previous month, so labels map to offsets from -1 to +10 months.
    months_ahead = F.pmod(month_number(F.col("label")) - F.month("month") + 1, 12) - 1
    return explode_quotes_with_tenor(reports.dropna(subset="month")).select(
        "capture_id",
        "tenor",
        "label",
        F.add_months("month", "tenor").alias("assumed_month"),
        F.add_months("month", months_ahead).alias("named_month"),
        (months_ahead - F.col("tenor")).alias("shift"),
    )


def unit_conversion_check(quotes: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare each quote's ton-to-gallon factor with its product's median factor and flag outliers.

    ``quotes`` is the output of ``all_product_quotes``.
    """
    first_means = (
        F.min_by("mean", F.when(F.col("unit") == unit, F.col("line_pos"))).alias(name)
        for unit, name in ((GALLON_UNIT, "gallon_mean"), (TON_UNIT, "ton_mean"))
    )
    pairs = (
        quotes.filter(F.col("mean") > 0)
        .groupBy("capture_id", "product", "label")
        .agg(*first_means)
        .dropna()
    )
    factors = materialize(
        pairs.withColumn("factor", F.col("ton_mean") / F.col("gallon_mean"))
    )
    median_factors = exact_median(factors, ["product"], "factor").withColumnRenamed(
        "median", "usual_factor"
    )
    ratio = F.try_divide("factor", "usual_factor")
    return salted_join(factors, median_factors, ["product"], "capture_id").select(
        *factors.columns,
        "usual_factor",
        is_true(~ratio.between(1 - tolerance, 1 + tolerance)).alias("suspect"),
    )


def build_daily_link_sketches(pages: DataFrame) -> DataFrame:
    """Aggregate index-page links per role and day into an exact count and an HLL sketch of distinct documents."""
    hrefs = F.filter(
        F.transform(extract_link_elements(F.col("html")), link_href),
        lambda href: href != "",
    )
    document_hashes = F.transform(hrefs, lambda href: F.xxhash64("feed_id", href))
    index_pages = with_decoded_columns(
        filter_by_role(pages, LISTING, SEARCH), documents=document_hashes
    )
    captures = select_per_capture(index_pages, "role", "run_date", "documents")
    return (
        captures.select("role", "run_date", F.explode("documents").alias("document"))
        .groupBy("role", "run_date")
        .agg(
            F.count("*").alias("n_links"),
            F.hll_sketch_agg("document", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_links_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into approximate distinct counts for each month and overall (period 'all')."""
    periods = F.explode(F.array(F.date_format("run_date", "yyyy-MM"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("role", "period")
        .agg(
            F.sum("n_links").alias("n_links"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_documents"),
        )
    )


def frequent_link_titles(pages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find link titles, stripped of dates and numbers, that make up at least ``min_share`` of all listing links."""
    prefix = F.regexp_extract(F.col("text"), r"\A[^0-9,]*", 0)
    listings = with_decoded_columns(
        filter_by_role(pages, LISTING),
        texts=F.transform(extract_link_elements(F.col("html")), link_text),
    )
    texts = select_per_capture(listings, "texts")
    titles = texts.select(F.explode("texts").alias("text")).select(
        F.lower(F.rtrim(prefix, F.lit(" -"))).alias("title")
    )
    counts = materialize(
        titles.groupBy("title").agg(F.count("*").alias("n_links"))
    ).filter(F.col("title") != "")
    return counts.filter(
        F.col("n_links") / counts.agg(F.sum("n_links")).scalar() >= min_share
    )
