"""Build the price summary: three daily prices per run, plus weekly and monthly prices when they are due.

Fetches are joined on run ID and URL, and the join key is unique on both sides. A missing or unparseable
report therefore affects only its own run and cadence, and is reflected in the status column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedesk.functions.dates import format_date_key
from pricedesk.functions.links import absolute_url
from pricedesk.operators.discovery import (
    DAILY,
    MONTHLY,
    PAGE_ROLE_BY_CADENCE,
    RUN_COLUMNS,
    WEEKLY,
    by_cadence,
    discover_reports,
    filter_due_links,
    filter_due_fetches,
    follow_links,
)
from pricedesk.operators.latest import DOWNLOAD_ORDER, get_latest_records
from pricedesk.operators.pages import with_site_root
from pricedesk.operators.readings import (
    DAILY_TENORS,
    ArchiveParser,
    ParsedArchive,
    read_everything,
    parse_index_pages,
    parse_report_pages,
    parse_workbooks,
)
from pricedesk.operators.skew import is_broadcastable, salted_join
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sources.archive import Archive

OK, MISSING, MALFORMED = STATUSES = ("ok", "missing", "malformed")
LINE_COLUMNS = ("value", "reference_date", "actual_date", "status")
SUMMARY_COLUMNS = (
    "run_id",
    "feed_id",
    "run_date",
    "ordinal",
    "marker",
    "quote_no",
    *LINE_COLUMNS,
)


def extraction_status(value: Column, malformed: Column | None = None) -> Column:
    """Return 'ok' for a non-null value (including zero), else 'malformed' if flagged as such, else 'missing'."""
    status = F.when(value.isNotNull(), OK)
    return (
        status if malformed is None else status.when(malformed, MALFORMED)
    ).otherwise(MISSING)


def daily_prices(
    runs: DataFrame, feeds: DataFrame, pages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract each run's midpoint prices for the current and next two delivery months."""
    linked_reports = follow_links(*_links_and_reports(runs, feeds, pages, DAILY, rules))
    lines = linked_reports.select(
        *RUN_COLUMNS, "url", F.posexplode(_daily_lines()).alias("tenor", "line")
    )
    return lines.select(*RUN_COLUMNS, "url", "tenor", "line.*")


def weekly_price(
    runs: DataFrame,
    feeds: DataFrame,
    pages: DataFrame,
    workbooks: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Extract the spot midpoint from the latest weekly issue's workbook, for runs where it is due.

    Other runs rarely download a workbook, so filtering theirs out first would cost more than parsing them.
    """
    sheets = parse_workbooks(workbooks, rules)
    linked_workbooks = join_linked_workbooks(
        *_links_and_reports(runs, feeds, pages, WEEKLY, rules), feeds, sheets
    )
    return linked_workbooks.select(*RUN_COLUMNS, "url", F.inline(_weekly_lines()))


def monthly_price(
    runs: DataFrame, feeds: DataFrame, pages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the contract price in cents for runs near a month boundary."""
    linked_reports = follow_links(
        *_links_and_reports(runs, feeds, pages, MONTHLY, rules)
    )
    return linked_reports.select(*RUN_COLUMNS, "url", F.inline(_monthly_lines()))


def get_cadence_links(
    runs: DataFrame, feeds: DataFrame, pages: DataFrame, cadence: str, rules: Rules
) -> DataFrame:
    """Return the report link for ``cadence`` for each run where it is due."""
    index_pages = parse_index_pages(pages, rules, [PAGE_ROLE_BY_CADENCE[cadence]])
    return filter_due_links(
        discover_reports(runs, feeds, index_pages, [cadence]), rules
    )


def trace_reports(
    runs: DataFrame, feeds: DataFrame, parsed_archive: ParsedArchive, rules: Rules
) -> DataFrame:
    """Return one row per run and due cadence with its link, parsed source fields and resulting ``lines``."""
    due_links = filter_due_links(
        discover_reports(runs, feeds, parsed_archive.index), rules
    )
    linked_reports = join_linked_workbooks(
        due_links, parsed_archive.reports, feeds, parsed_archive.sheets
    )
    lines = by_cadence(
        {DAILY: _daily_lines(), WEEKLY: _weekly_lines(), MONTHLY: _monthly_lines()}
    )
    return linked_reports.withColumn("lines", lines)


def stack_cadences(
    runs: DataFrame, feeds: DataFrame, parsed_archive: ParsedArchive, rules: Rules
) -> DataFrame:
    """Return one row per run and due cadence with its source ``url`` and its ``lines`` ordered by tenor."""
    return trace_reports(runs, feeds, parsed_archive, rules).select(
        *RUN_COLUMNS, "cadence", "url", "lines"
    )


def attach_markers(
    reports: DataFrame, markers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Expand ``lines`` to one row per due marker. Markers whose tenor is not quoted get the status 'missing'."""
    if is_broadcastable(markers):
        joined = reports.join(markers, "cadence", how)
    else:
        joined = salted_join(reports, markers, ["cadence"], "run_id", how)
    return (
        joined.withColumn("line", F.get("lines", "tenor"))
        .select(
            *reports.drop("lines").columns, "ordinal", "marker", "quote_no", "line.*"
        )
        .fillna({"status": MISSING})
    )


def build_reports(
    runs: DataFrame,
    archive: Archive,
    rules: Rules = DEFAULT_RULES,
    parser: ArchiveParser = read_everything,
) -> DataFrame:
    """Parse the archive and apply ``stack_cadences`` to the result."""
    return stack_cadences(runs, archive.feeds, parser(archive, rules), rules)


def price_summary(
    runs: DataFrame,
    archive: Archive,
    rules: Rules = DEFAULT_RULES,
    parser: ArchiveParser = read_everything,
) -> DataFrame:
    """Build the report lines for all runs, with ``SUMMARY_COLUMNS``, launched_at, cadence and the source url."""
    return attach_markers(build_reports(runs, archive, rules, parser), archive.markers)


def join_linked_workbooks(
    links: DataFrame, reports: DataFrame, feeds: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Apply ``follow_links``, then join the run's latest download of the workbook each page links to.

    Workbook URLs are resolved on the captures, which all have a feed. Every later join is scoped to a run.
    """
    reports_with_root = with_site_root(reports, feeds, "capture_id")
    resolved = reports_with_root.withColumn(
        "attachment_url", absolute_url(F.col("attachment_href"), F.col("site_root"))
    )
    downloads = get_latest_records(sheets, ("run_id", "url"), DOWNLOAD_ORDER).drop(
        "fetched_at"
    )
    linked_reports = follow_links(links, resolved.drop("site_root"))
    return linked_reports.join(
        downloads.withColumnRenamed("url", "attachment_url"),
        ["run_id", "attachment_url"],
        "left",
    )


def _links_and_reports(
    runs: DataFrame, feeds: DataFrame, pages: DataFrame, cadence: str, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    pages = filter_due_fetches(pages, runs, cadence, rules)
    return get_cadence_links(runs, feeds, pages, cadence, rules), parse_report_pages(
        pages, rules
    )


def _daily_lines() -> Column:
    # Null all tenors if any line is malformed: dropping only that line would shift later ones to the wrong month.
    malformed = F.col("malformed")
    date_text = F.col("date_text")
    values = (
        F.when(~malformed, F.get("means", tenor)) for tenor in range(DAILY_TENORS)
    )
    return F.array(
        *(_line_struct(value, date_text, date_text, malformed) for value in values)
    )


def _weekly_lines() -> Column:
    return F.array(
        _line_struct(
            F.col("spot"), format_date_key(F.col("period")), F.col("spot_date")
        )
    )


def _monthly_lines() -> Column:
    return F.array(
        _line_struct(
            F.col("cents"), format_date_key(F.col("period")), F.col("date_text")
        )
    )


def _line_struct(
    value: Column,
    reference_date: Column,
    actual_date: Column,
    malformed: Column | None = None,
) -> Column:
    fields = (value, reference_date, actual_date, extraction_status(value, malformed))
    return F.struct(*(field.alias(name) for field, name in zip(fields, LINE_COLUMNS)))
