"""Extract text, links, dates and quotes from captured pages into DataFrames.

Pages are parsed in the task that reads them and deduplicated afterwards, so only the extracted fields
are shuffled, never the raw HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions import dates, links, markup, quotes
from pricedesk.functions.entities import with_decoded_columns
from pricedesk.functions.numbers import midpoint
from pricedesk.functions.text import equals_ignore_case, null_if_empty, strip
from pricedesk.operators.skew import look_up
from pricedesk.rules import DEFAULT_RULES, Rules

LISTING = "listing"
SEARCH = "search"
REPORT = "report"
HTTP_OK = 200
GALLON_UNIT = "cents_per_gallon"
TON_UNIT = "usd_per_ton"


def filter_by_role(pages: DataFrame, *roles: str) -> DataFrame:
    """Keep the captures with one of the given roles."""
    return pages.filter(F.col("role").isin(*roles))


def filter_ok_status(fetches: DataFrame) -> DataFrame:
    """Keep the captures or downloads with HTTP status 200."""
    return fetches.filter(F.col("status") == HTTP_OK)


def fetch_failed() -> Column:
    """Return whether a capture has no response, a non-200 status or no content."""
    return ~F.col("status").eqNullSafe(HTTP_OK) | F.col("html").isNull()


def select_per_capture(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``capture_id`` and the given columns, then deduplicate by ``capture_id``."""
    return pages.select("capture_id", *columns).dropDuplicates(["capture_id"])


def with_text(pages: DataFrame) -> DataFrame:
    """Add each page's ``text``."""
    return with_decoded_columns(pages, text=markup.page_text("html"))


def with_site_root(
    df: DataFrame, feeds: DataFrame, salt_col: str | None = None
) -> DataFrame:
    """Add the ``site_root`` of each row's feed, or null for an unknown feed.

    The feeds table grows with the data, so there is no broadcast hint: Spark auto-broadcasts it while it is small.
    Beyond that, a skewed feed is salted across all tasks by ``salt_col``, which must be cheap to compute twice.
    Without ``salt_col``, skew handling is left to adaptive query execution.
    """
    roots = feeds.select("feed_id", "site_root")
    return (
        look_up(df, roots, "feed_id", salt_col)
        if salt_col
        else df.join(roots, "feed_id", "left")
    )


def html_to_text(pages: DataFrame) -> DataFrame:
    """Return the plain text of each capture."""
    return select_per_capture(with_text(pages), "text")


def extract_anchors(pages: DataFrame) -> DataFrame:
    """Return one row per link in each capture, with its position, href and text."""
    elements = select_per_capture(
        pages, markup.extract_link_elements(F.col("html")).alias("elements")
    )
    anchors = elements.select(
        "capture_id", F.posexplode("elements").alias("pos", "element")
    )
    element = F.col("element")
    # Decode each column in a separate step, so the HTML entity table is used in place instead of copied per link.
    with_href = with_decoded_columns(anchors, href=markup.link_href(element))
    return with_decoded_columns(with_href, text=markup.link_text(element)).drop(
        "element"
    )


def extract_text_and_links(pages: DataFrame, key: str) -> DataFrame:
    """Extract the text, link count and first usable link from any archive with a unique ``key``, url and html."""
    with_links = with_decoded_columns(
        with_text(pages), links=markup.with_hrefs(markup.page_links("html"))
    )
    first_link = links.first_link(links.filter_usable_links(F.col("links")))
    return with_links.select(
        key,
        "text",
        F.coalesce(F.array_size("links"), F.lit(0)).alias("n_links"),
        links.absolute_url(
            first_link.href, links.extract_site_root(F.col("url"))
        ).alias("first_url"),
    )


def extract_report_dates(pages: DataFrame) -> DataFrame:
    """Extract the publication date and its source format from each report capture."""
    text = F.col("text")
    reports = with_text(filter_by_role(pages, REPORT)).withColumn(
        "report_date", dates.find_date(text)
    )
    date_text = dates.date_key_or_raw(F.col("report_date"), text)
    return select_per_capture(
        reports,
        date_text.alias("date_text"),
        "report_date",
        dates.detect_date_format(text).alias("shape"),
    )


def explode_quotes_with_tenor(reports: DataFrame) -> DataFrame:
    """Explode ``quotes`` into one row per quote. The tenor is the array position, regardless of the label."""
    other_cols = reports.drop("quotes").columns
    lines = reports.select(
        *other_cols, F.posexplode("quotes").alias("tenor", "quote")
    ).select(*other_cols, "tenor", "quote.*")
    return lines.withColumn("mean", midpoint(F.col("low"), F.col("high")))


def parse_range_lines(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse every low-high price range line in the product's block of each report capture."""
    block = quotes.block_quotes("text", rules)
    return explode_quotes_with_tenor(
        select_per_capture(
            with_text(filter_by_role(pages, REPORT)), block.alias("quotes")
        )
    )


def extract_contract_prices(
    pages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the contract price from each report capture that contains one."""
    match = quotes.first_price_match("text", rules)
    matches = select_per_capture(
        with_text(filter_by_role(pages, REPORT)), match.alias("match")
    )
    return matches.filter(F.col("match").isNotNull()).select("capture_id", "match.*")


def rank_weekly_issues(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rank the weekly issues in each search capture. ``place`` is the rank, starting at 1 for the preferred issue."""
    searches = with_decoded_columns(
        filter_by_role(pages, SEARCH),
        issues=links.rank_issues(markup.page_links("html"), rules),
    )
    ranked = select_per_capture(searches, "issues")
    return ranked.select(
        "capture_id", F.posexplode("issues").alias("index", "link")
    ).select(
        "capture_id",
        "link.pos",
        "link.href",
        "link.issue",
        "link.is_reissue",
        (F.col("index") + 1).alias("place"),
    )


def first_attachment(
    pages: DataFrame, feeds: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the first workbook link and the workbook link count for each report capture that has any."""
    with_links = with_decoded_columns(
        filter_by_role(pages, REPORT), links=links.attachment_links("html", rules)
    )
    reports = select_per_capture(with_links, "run_id", "feed_id", "fetched_at", "links")
    first_link = links.first_link(F.col("links"))
    return with_site_root(reports.filter(F.array_size("links") > 0), feeds).select(
        "capture_id",
        "run_id",
        "fetched_at",
        first_link.pos.alias("pos"),
        links.absolute_url(first_link.href, F.col("site_root")).alias("attachment_url"),
        F.array_size("links").alias("n_links"),
    )


def all_product_quotes(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Extract quotes for all products and both units, forward-filling product and unit from headings and captions."""
    with_lines = with_text(filter_by_role(pages, REPORT)).withColumn(
        "lines", F.transform(F.split("text", "\n"), strip)
    )
    outlines = select_per_capture(
        with_lines, _parse_outline(F.col("lines"), rules).alias("outline")
    )
    window = (
        Window.partitionBy("capture_id")
        .orderBy("line_pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # A heading sets the unit to '', so the previous product's unit is not forward-filled past it.
    filled = outlines.select("capture_id", F.inline("outline")).withColumns(
        {
            name: F.last(name, ignorenulls=True).over(window)
            for name in ("product", "unit")
        }
    )
    return (
        filled.filter(
            F.col("quote").isNotNull()
            & F.col("product").isNotNull()
            & (F.col("unit") != "")
        )
        .select(
            "capture_id",
            "line_pos",
            "product",
            "unit",
            *quotes.parse_quote_fields(F.col("quote")),
        )
        .withColumn("mean", midpoint(F.col("low"), F.col("high")))
    )


def _parse_outline(lines: Column, rules: Rules) -> Column:
    """Parse headings, captions and quote lines into (line_pos, product, unit, quote) structs, dropping other lines."""

    def parse_line(line: Column, pos: Column) -> Column:
        def build_entry(**values: Column) -> Column:
            fields = (
                values.get(name, F.lit(None)).cast("string").alias(name)
                for name in ("product", "unit", "quote")
            )
            return F.struct(pos.alias("line_pos"), *fields)

        is_heading = (
            line.endswith(")") & line.contains("(") & line.rlike(r"(?i)basis\)\z")
        )
        name = F.coalesce(
            null_if_empty(strip(F.substring_index(line, "(", 1))),
            F.get(lines, pos - 1),
            F.lit(""),
        )
        return (
            F.when(is_heading, build_entry(product=F.lower(name), unit=F.lit("")))
            .when(
                equals_ignore_case(line, rules.gallon_caption),
                build_entry(unit=F.lit(GALLON_UNIT)),
            )
            .when(
                equals_ignore_case(line, rules.ton_caption),
                build_entry(unit=F.lit(TON_UNIT)),
            )
            .when(quotes.is_quote_line(line), build_entry(quote=line))
        )

    return F.array_compact(F.transform(lines, parse_line))
