"""Jobs that process archived weekly sheets, for which only cell data was retained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators import sheet_history, sheets
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sources.tables import read_table

_KEY = ["sheet_id"]


def locate_price_column(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the dimensions, header rows and spot price column of each archived sheet."""
    layouts = sheet_history.detect_archived_layouts(
        *_read_sheets(spark, data_dir), rules
    )
    return layouts.select(*_KEY, *sheets.LAYOUT_COLUMNS)


def last_observation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the spot midpoint and its date from the last row of each archived sheet."""
    archived_sheets, cells = _read_sheets(spark, data_dir)
    observations = archived_sheets.join(
        sheets.extract_last_observation(cells, _KEY, rules), _KEY, "left"
    )
    return observations.select(*_KEY, "row_idx", "low", "high", "value", "actual_date")


def head_tail_rows(
    spark: SparkSession,
    data_dir: str,
    head: int = 9,
    tail: int = 2,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a preview of each sheet: the first and last rows of its date and price columns."""
    archived_sheets, cells = _read_sheets(spark, data_dir)
    return sheets.head_tail_rows(
        cells,
        sheet_history.detect_archived_layouts(archived_sheets, cells, rules),
        _KEY,
        head,
        tail,
    )


def sheet_price_series(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot the archived sheets into a long-format table of all products, price kinds and weeks."""
    return sheet_history.sheet_price_series(*_read_sheets(spark, data_dir), rules).drop(
        "run_date"
    )


def sheet_restatements(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find historical weekly prices that a publisher restated in a later sheet."""
    return sheet_history.sheet_restatements(
        sheet_history.sheet_price_series(*_read_sheets(spark, data_dir), rules)
    )


def sheet_layout_changes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect changes in the position of the headers or price column across each feed's sheets."""
    return sheet_history.sheet_layout_changes(
        sheet_history.detect_archived_layouts(*_read_sheets(spark, data_dir), rules)
    )


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the display width of each sheet column from its longest cell."""
    return sheets.column_widths(read_table(spark, data_dir, "sheet_cells"), _KEY)


def _read_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "archived_sheets"), read_table(
        spark, data_dir, "sheet_cells"
    )
