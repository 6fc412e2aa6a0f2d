"""Price history extraction from weekly sheets, and change detection between consecutive sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions.columns import is_distinct_from
from pricedesk.functions.dates import find_date
from pricedesk.functions.numbers import cell_number, midpoint
from pricedesk.functions.text import strip
from pricedesk.operators.latest import DOWNLOAD_ORDER, get_latest_records
from pricedesk.operators.pages import filter_ok_status
from pricedesk.operators.sheets import (
    filter_non_empty_cells,
    join_sheet_metadata,
    locate_price_column,
    with_sheet_join_hint,
    select_price_columns,
)
from pricedesk.operators.skew import with_previous_row
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sources.xlsx import scan_cells
from pricedesk.workspace import materialize

SHEET_ORDER = ("run_date", "sheet_id")


def detect_archived_layouts(
    sheets: DataFrame, cells: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect the layout of every archived sheet. A sheet without cells has size 0 and is not usable."""
    layouts = sheets.join(
        locate_price_column(cells, ["sheet_id"], rules), "sheet_id", "left"
    )
    return layouts.fillna({"n_rows": 0, "n_cols": 0, "usable": False})


def extract_workbook_cells(workbooks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract the cells of every distinct, successful download.

    Downloads are deduplicated before decoding, because the files are smaller than their decoded cells.
    """
    files = filter_ok_status(workbooks).select(
        "download_id", *passthrough_cols, "content"
    )
    return scan_cells(files.dropDuplicates(["download_id"]))


def sheet_price_series(
    sheets: DataFrame, cells: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reshape archived sheets into one row per product, price kind and dated sheet row.

    Cells are deduplicated first, so that duplicates cannot skew the joins.
    """
    cells = materialize(filter_non_empty_cells(cells).distinct())
    series = _locate_series_columns(cells, rules).join(
        sheets.select("sheet_id", "feed_id", "run_date"), "sheet_id"
    )
    return (
        join_sheet_metadata(
            extract_dated_ranges(cells), series, ["sheet_id", "col_idx"]
        )
        .select(
            "sheet_id",
            "product",
            "kind",
            "row_idx",
            "feed_id",
            "run_date",
            "price_date",
            "low",
            "high",
        )
        .withColumn("mean", midpoint(F.col("low"), F.col("high")))
    )


def _locate_series_columns(cells: DataFrame, rules: Rules) -> DataFrame:
    """Return the leftmost column for each product and kind in a sheet's header rows, with the sheet's n_rows."""
    layouts = locate_price_column(cells, ["sheet_id"], rules).dropna(
        subset="market_row"
    )
    header_rows = layouts.unpivot(
        ["sheet_id", "n_rows"], ["market_row", "type_row"], "header", "row_idx"
    )
    header_labels = (
        F.max(F.when(F.col("header") == header, strip(F.col("text")))).alias(name)
        for header, name in (("market_row", "product"), ("type_row", "kind"))
    )
    return (
        filter_non_empty_cells(cells)
        .filter("col_idx > 0")
        .join(with_sheet_join_hint(header_rows), ["sheet_id", "row_idx"])
        .groupBy("sheet_id", "n_rows", "col_idx")
        .agg(*header_labels)
        .filter((F.col("product") != "") & (F.col("kind") != ""))
        .groupBy("sheet_id", "n_rows", "product", "kind")
        .agg(F.min("col_idx").alias("col_idx"))
    )


def extract_dated_ranges(cells: DataFrame) -> DataFrame:
    """Extract each pair of adjacent numbers as low and high from the rows that start with a price_date.

    ``cells`` must already be deduplicated.
    """
    column, text = F.col("col_idx"), F.col("text")
    parsed = filter_non_empty_cells(cells).select(
        "sheet_id",
        "row_idx",
        column,
        F.when(column == 0, find_date(text)).alias("price_date"),
        F.when(column > 0, cell_number(text)).alias("low"),
    )
    row_window = Window.partitionBy("sheet_id", "row_idx").orderBy(column)
    high = F.when(
        F.lead(column).over(row_window) == column + 1, F.lead("low").over(row_window)
    )
    return parsed.withColumns(
        {"price_date": F.first("price_date").over(row_window), "high": high}
    ).dropna()


def sheet_restatements(series: DataFrame) -> DataFrame:
    """Return the weeks whose price range differs from the feed's previous sheet containing that week.

    ``series`` is the output of ``sheet_price_series``.
    """
    week_keys = ["feed_id", "product", "kind", "price_date"]
    observations = get_latest_records(
        series.drop("mean"), [*week_keys, *SHEET_ORDER], ["row_idx"]
    ).drop("row_idx")
    lagged = with_previous_row(
        observations, week_keys, SHEET_ORDER, ["sheet_id", "low", "high"]
    )
    previous = F.col("previous")
    return lagged.filter(
        (previous.low != F.col("low")) | (previous.high != F.col("high"))
    ).select(
        "sheet_id",
        "product",
        "kind",
        "price_date",
        "feed_id",
        *(previous[name].alias(f"old_{name}") for name in ("sheet_id", "low", "high")),
        "low",
        "high",
    )


def sheet_layout_changes(layouts: DataFrame) -> DataFrame:
    """Return the sheets whose header rows or price column moved since the feed's previous sheet.

    ``layouts`` is the output of ``detect_archived_layouts``.
    """
    lag_cols = ["sheet_id", "market_row", "type_row", "price_col", "usable"]
    lagged = with_previous_row(layouts, ["feed_id"], SHEET_ORDER, lag_cols)
    previous = F.col("previous")
    headers_moved = is_distinct_from(
        previous.market_row, F.col("market_row")
    ) | is_distinct_from(previous.type_row, F.col("type_row"))
    return lagged.filter(
        previous.isNotNull()
        & (headers_moved | is_distinct_from(previous.price_col, F.col("price_col")))
    ).select(
        "sheet_id",
        "feed_id",
        "run_date",
        previous.sheet_id.alias("old_sheet_id"),
        previous.price_col.alias("old_price_col"),
        "price_col",
        headers_moved.alias("headers_moved"),
        (previous.usable & ~F.col("usable")).alias("broke"),
    )


def build_weekly_spot_history(
    workbooks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one spot range per feed and week, taken from the latest download containing that week."""
    keys = ["download_id", "feed_id", "fetched_at"]
    cells = materialize(
        extract_workbook_cells(workbooks, "feed_id", "fetched_at").drop(
            "n_rows", "n_cols"
        )
    )
    price_rows = select_price_columns(
        cells, locate_price_column(cells, keys, rules), keys
    ).withColumns(
        {
            "price_date": find_date("label"),
            "low": cell_number(F.col("low_text")),
            "high": cell_number(F.col("high_text")),
        }
    )
    versions = (
        price_rows.dropna(subset=["price_date", "low", "high"])
        .groupBy("feed_id", "price_date", "low", "high")
        .agg(F.max(F.struct(*DOWNLOAD_ORDER, "row_idx")).alias("seen"))
    )
    return versions.groupBy("feed_id", "price_date").agg(
        F.max_by("low", "seen").alias("low"),
        F.max_by("high", "seen").alias("high"),
        F.max_by(midpoint(F.col("low"), F.col("high")), "seen").alias("mean"),
        F.max("seen").download_id.alias("download_id"),
        F.count("*").cast("int").alias("n_versions"),
    )
