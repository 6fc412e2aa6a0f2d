"""Parse the fields that the report needs from each capture and download.

Pages and workbooks account for nearly all of the archive's size. Each is reduced to a few fields in the
task that reads it, and selection and joins run on those fields. Spark's column pruning means a job
only computes the fields it uses.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedesk.functions import links, quotes
from pricedesk.functions.dates import normalize_date
from pricedesk.functions.entities import with_decoded_columns
from pricedesk.functions.markup import page_links, page_text
from pricedesk.functions.numbers import midpoint
from pricedesk.operators.latest import CAPTURE_ORDER, DOWNLOAD_ORDER
from pricedesk.operators.pages import (
    LISTING,
    REPORT,
    SEARCH,
    fetch_failed,
    filter_ok_status,
    filter_by_role,
)
from pricedesk.operators.sheets import (
    extract_last_observation,
    filter_last_observation_cells,
)
from pricedesk.rules import Rules
from pricedesk.sources.archive import Archive
from pricedesk.sources.xlsx import scan_cells

# The current delivery month and the next two.
DAILY_TENORS = 3
# Column holding the rule set index when a page is parsed with multiple rule sets.
RULE_SET = "rule_set"
# The rules that each parsed field depends on.
_RULES_BY_FIELD = {
    "daily_href": ("daily_title",),
    "monthly_href": ("monthly_title",),
    "weekly_href": ("weekly_title", "weekly_candidates"),
    "attachment_href": ("attachment_extension",),
    "cents": ("price_phrases", "price_unit"),
    "date_text": (),
}


class ParsedArchive(NamedTuple):
    """The fields parsed from listing and search captures, report captures and workbook downloads."""

    index: DataFrame
    reports: DataFrame
    sheets: DataFrame


# A function that parses an archive with the given rules.
ArchiveParser = Callable[[Archive, Rules], ParsedArchive]


def read_everything(archive: Archive, rules: Rules) -> ParsedArchive:
    """Parse all pages and workbooks of an archive."""
    return ParsedArchive(
        parse_index_pages(archive.pages, rules),
        parse_report_pages(archive.pages, rules),
        parse_workbooks(archive.workbooks, rules),
    )


def parse_index_pages(
    pages: DataFrame,
    rules: Rules,
    roles: Sequence[str] = (LISTING, SEARCH),
    extra_rule_sets: Sequence[Rules] = (),
) -> DataFrame:
    """Extract the daily, monthly or weekly report href from each listing or search capture.

    With ``extra_rule_sets``, each capture is parsed once and yields one row per ``RULE_SET``: 0 for ``rules``,
    followed by the extra rule sets in order.
    """
    is_listing = F.col("role") == LISTING
    is_search = F.col("role") == SEARCH
    parsed = _with_fields(
        with_decoded_columns(filter_by_role(pages, *roles), links=page_links("html")),
        [rules, *extra_rule_sets],
        daily_href=lambda rule_set: F.when(
            is_listing, links.first_titled_href("links", rule_set.daily_title)
        ),
        monthly_href=lambda rule_set: F.when(
            is_listing, links.first_titled_href("links", rule_set.monthly_title)
        ),
        weekly_href=lambda rule_set: F.when(
            is_search, links.first_link(links.rank_issues("links", rule_set)).href
        ),
    )
    rule_set_cols = [RULE_SET] if extra_rule_sets else []
    return parsed.select(
        "run_id",
        "role",
        *CAPTURE_ORDER,
        "daily_href",
        "monthly_href",
        "weekly_href",
        *rule_set_cols,
    )


def parse_report_pages(
    pages: DataFrame, rules: Rules, extra_rule_sets: Sequence[Rules] = ()
) -> DataFrame:
    """Parse each report capture as all three report types, since its URL does not identify the type.

    ``extra_rule_sets`` works as in ``parse_index_pages``.
    """
    reports = _with_fields(
        with_decoded_columns(filter_by_role(pages, REPORT), text=page_text("html")),
        [rules, *extra_rule_sets],
        date_text=lambda _: normalize_date("text"),
        cents=lambda rule_set: quotes.first_price_match("text", rule_set).cents,
        attachment_href=lambda rule_set: links.first_link(
            links.attachment_links("html", rule_set)
        ).href,
    )
    rule_set_cols = [RULE_SET] if extra_rule_sets else []
    return with_daily_means(reports, rules, extra_rule_sets).select(
        "run_id",
        "url",
        *CAPTURE_ORDER,
        "feed_id",
        fetch_failed().alias("fetch_failed"),
        "date_text",
        "means",
        "malformed",
        "cents",
        "attachment_href",
        *rule_set_cols,
    )


def with_daily_means(
    reports: DataFrame, rules: Rules, extra_rule_sets: Sequence[Rules] = ()
) -> DataFrame:
    """Parse ``text`` to add the ``means`` of the first quote lines and a flag for any ``malformed`` quote line.

    With ``extra_rule_sets``, each row is parsed with the rules selected by its ``RULE_SET``.
    """
    block = _by_rule_set(
        [rules, *extra_rule_sets],
        lambda rule_set: quotes.block_quotes("text", rule_set),
    )
    all_means = F.transform(block, lambda quote: midpoint(quote.low, quote.high))
    return reports.withColumn("means", all_means).withColumns(
        {
            "malformed": F.exists("means", lambda mean: mean.isNull()),
            "means": F.slice("means", 1, DAILY_TENORS),
        }
    )


def parse_workbooks(workbooks: DataFrame, rules: Rules) -> DataFrame:
    """Extract each download's last ``spot`` midpoint with its date and row index.

    These are null for failed, unreadable or unusable downloads.
    """
    cells = scan_cells(
        filter_ok_status(workbooks).select("download_id", "content"), rules.header_rows
    )
    observations = extract_last_observation(
        filter_last_observation_cells(cells, rules), ["download_id"], rules
    )
    spots = observations.selectExpr(
        "download_id",
        "value as spot",
        "actual_date as spot_date",
        "row_idx as spot_row",
    )
    downloads = workbooks.select(
        "run_id", "url", *DOWNLOAD_ORDER, F.col("status").alias("download_status")
    )
    return downloads.dropDuplicates(["download_id"]).join(spots, "download_id", "left")


def _with_fields(
    pages: DataFrame, rule_sets: Sequence[Rules], **fields: Callable[[Rules], Column]
) -> DataFrame:
    """Add the fields, with one row per page and rule set. Fields whose rules match in every set are computed once."""
    base_rules, *extra_rule_sets = rule_sets
    varying = {
        name: _by_rule_set(rule_sets, build_field)
        for name, build_field in fields.items()
        if any(
            getattr(rule_set, rule) != getattr(base_rules, rule)
            for rule_set in extra_rule_sets
            for rule in _RULES_BY_FIELD[name]
        )
    }
    shared = with_decoded_columns(
        pages,
        **{
            name: build_field(base_rules)
            for name, build_field in fields.items()
            if name not in varying
        },
    )
    if not extra_rule_sets:
        return shared
    return with_decoded_columns(
        shared.withColumn(RULE_SET, F.explode(F.lit(list(range(len(rule_sets)))))),
        **varying,
    )


def _by_rule_set(
    rule_sets: Sequence[Rules], build_field: Callable[[Rules], Column]
) -> Column:
    """Build the field with the rules selected by each row's ``RULE_SET``. A single rule set needs no such column."""
    expr = build_field(rule_sets[0])
    for index, rules in enumerate(rule_sets[1:], 1):
        expr = F.when(F.col(RULE_SET) == index, build_field(rules)).otherwise(expr)
    return expr
