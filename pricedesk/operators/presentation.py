"""Report formatting: display types, the HTML email table and workbook cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedesk.functions.numbers import (
    MISSING,
    fill_missing,
    finite_or_null,
    format_fixed_decimal,
    integer_key,
    plain_decimal,
)
from pricedesk.operators.discovery import source_category, source_ordinal
from pricedesk.operators.sheets import cell_width
from pricedesk.operators.summary import LINE_COLUMNS, attach_markers

# Column headings for the summary (marker price, quote number, reference date, actual date) and the source
# list. The price column goes between the two pairs and uses the run date as its heading.
MARKER_HEADINGS = ("Marker 가격", "Quot. No")
DATE_HEADINGS = ("기준 날짜", "실제 날짜")
SOURCE_HEADINGS = ("Category", "URL")
SUMMARY_SHEET, SOURCE_SHEET = "Summary", "URL"

# Opening tags of the email table. Styles are inline because email clients strip style sheets.
TABLE_TAG = (
    '<table border="1" cellpadding="5" cellspacing="0" style="border-collapse:collapse; text-align:center; '
    'font-family:Calibri, Arial, sans-serif; font-size:13px;">'
)
HEADER_ROW_TAG = '<tr style="text-align: center;">'


def coerce_report_types(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format prices as one-decimal text or N/A, and cast dates to integer keys, keeping the text if the cast fails."""
    price_text = fill_missing(format_fixed_decimal(F.col("price"), 1)).alias(
        "price_text"
    )
    typed = entries.select(*keys, price_text, "reference_date", "actual_date")
    for name in ("reference", "actual"):
        text = F.col(f"{name}_date")
        key = F.col(f"{name}_key")
        typed = typed.withColumn(f"{name}_key", integer_key(text))
        typed = typed.withColumn(f"{name}_text", F.when(key.isNull(), text))
    return typed.drop("reference_date", "actual_date")


def aggregate_reports(report_rows: DataFrame, markers: DataFrame) -> DataFrame:
    """Aggregate to one row per run, with sorted summary ``lines`` and ``sources`` (at most one per marker)."""
    line = F.when(
        F.col("ordinal").isNotNull(),
        F.struct("ordinal", "marker", "quote_no", *LINE_COLUMNS),
    )
    source = F.struct(
        source_ordinal().alias("ordinal"), source_category().alias("category"), "url"
    )
    return (
        attach_markers(report_rows, markers, "left")
        .groupBy("run_id", "feed_id", "run_date", "launched_at")
        .agg(
            F.sort_array(F.collect_list(line)).alias("lines"),
            F.sort_array(F.collect_set(source)).alias("sources"),
        )
    )


def render_html_table(reports: DataFrame) -> DataFrame:
    """Render each summary from ``aggregate_reports`` as an HTML table for its notification email."""
    n_rows = F.array_size("lines").alias("n_rows")
    return reports.select(
        "run_id", "feed_id", "run_date", n_rows, html_table().alias("html")
    )


def html_table() -> Column:
    """Build the HTML table for a row of ``aggregate_reports``."""

    def render_body_row(line: Column) -> Column:
        price = fill_missing(
            F.regexp_replace(format_fixed_decimal(line.value, 6), r"0{1,5}\z", "")
        )
        cells = _html_cells(
            "td",
            [line.marker, line.quote_no, price, line.reference_date, line.actual_date],
        )
        return F.concat(F.lit("<tr>"), cells, F.lit("</tr>"))

    return F.concat(
        F.lit(f"{TABLE_TAG}<thead>{HEADER_ROW_TAG}"),
        _html_cells("th", _summary_headings()),
        F.lit("</tr></thead><tbody>"),
        F.array_join(F.transform("lines", render_body_row), ""),
        F.lit("</tbody></table>"),
    )


def workbook_cells() -> Column:
    """Build the cells of both sheets for a row of ``aggregate_reports``, in the format ``pack_workbooks`` expects."""

    def build_summary_row(line: Column) -> Column:
        price = _build_cell("price", F.lit(MISSING), finite_or_null(line.value))
        dates = (
            _build_cell("integer", text, integer_key(text))
            for text in (line.reference_date, line.actual_date)
        )
        return F.array(
            _build_cell("text", line.marker),
            _build_cell("text", line.quote_no),
            price,
            *dates,
        )

    def build_source_row(source: Column) -> Column:
        return F.array(
            _build_cell("text", source.category), _build_cell("link", source.url)
        )

    return F.concat(
        _build_sheet(
            0,
            SUMMARY_SHEET,
            _summary_headings(),
            F.transform("lines", build_summary_row),
        ),
        _build_sheet(
            1,
            SOURCE_SHEET,
            list(map(F.lit, SOURCE_HEADINGS)),
            F.transform("sources", build_source_row),
        ),
    )


def _summary_headings() -> list[Column]:
    return [
        *map(F.lit, MARKER_HEADINGS),
        F.col("run_date").cast("string"),
        *map(F.lit, DATE_HEADINGS),
    ]


def _html_cells(tag: str, texts: list[Column]) -> Column:
    def render_cell(text: Column) -> Column:
        for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = F.replace(text, F.lit(character), F.lit(entity))
        return F.concat_ws("", F.lit(f"<{tag}>"), text, F.lit(f"</{tag}>"))

    return F.array_join(F.transform(F.array(*texts), render_cell), "")


def _build_cell(style: str, text: Column, number: Column | None = None) -> Column:
    """Build a cell struct that holds ``number`` if it is not null, otherwise ``text``."""
    number = (F.lit(None) if number is None else number).cast("double")
    return F.struct(
        F.when(number.isNull(), text).alias("text"),
        number.alias("number"),
        F.lit(style).alias("style"),
    )


def _build_sheet(
    sheet_idx: int, sheet_name: str, headings: list[Column], body: Column
) -> Column:
    """Flatten the header and body rows into one array of cells, each with its position and width."""

    def with_position(cell: Column, row_idx: Column, col_idx: Column) -> Column:
        return F.struct(
            F.lit(sheet_idx).alias("tab"),
            F.lit(sheet_name).alias("sheet"),
            row_idx.alias("row_idx"),
            col_idx.alias("col_idx"),
            *(cell[field].alias(field) for field in ("text", "number", "style")),
            cell_width(F.coalesce(cell.text, plain_decimal(cell.number))).alias(
                "width"
            ),
        )

    rows = F.array_prepend(
        body, F.array(*(_build_cell("header", heading) for heading in headings))
    )
    grid = F.transform(
        rows, lambda row, i: F.transform(row, lambda cell, j: with_position(cell, i, j))
    )
    return F.flatten(grid)
