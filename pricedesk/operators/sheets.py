"""Header detection and price extraction for raw sheets, given as rows of (row_idx, col_idx, text).

``keys`` are the columns that identify a sheet, so the same operators work on archived cells and decoded
workbooks. A sheet is never collected into a single task: it is aggregated by column or by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions.columns import is_true
from pricedesk.functions.dates import normalize_date
from pricedesk.functions.numbers import cell_number, midpoint, safe_midpoint
from pricedesk.functions.text import contains_ignore_case
from pricedesk.operators.skew import SALT_BUCKETS
from pricedesk.rules import DEFAULT_RULES, Rules

LAYOUT_COLUMNS = ("n_rows", "n_cols", "market_row", "type_row", "price_col", "usable")

# Padding added to the length of a column's longest text.
WIDTH_PADDING = 5

_ROWS_PER_SALT_BUCKET = 4096


def filter_non_empty_cells(cells: DataFrame) -> DataFrame:
    """Return the cells whose text is neither null nor ''."""
    return cells.filter(F.col("text") != "")


def with_sheet_join_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to per-sheet metadata that will be joined with cells.

    Cells compress so well that Spark, estimating from file size, would broadcast millions of them.
    A sort-merge join can spill to disk.
    """
    return df.hint("merge")


def join_sheet_metadata(
    df: DataFrame, metadata: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df``, which must have row_idx, with a few ``metadata`` rows per sheet, which must have n_rows.

    The join is salted by row block: a long sheet's metadata is replicated so that its rows are joined in many tasks.
    """
    n_buckets = F.least(
        F.ceil(F.col("n_rows") / _ROWS_PER_SALT_BUCKET), F.lit(SALT_BUCKETS)
    )
    replicated = metadata.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    ).drop("n_rows")
    salted = df.withColumn(
        "lane", F.floor(F.col("row_idx") / _ROWS_PER_SALT_BUCKET) % SALT_BUCKETS
    )
    return salted.join(with_sheet_join_hint(replicated), [*keys, "lane"])


def filter_last_observation_cells(cells: DataFrame, rules: Rules) -> DataFrame:
    """Keep only the cells needed to extract each sheet's last observation. Requires n_rows and n_cols columns."""
    row = F.col("row_idx")
    column = F.col("col_idx")
    text = F.col("text")
    matches_series = text.contains(rules.product) | text.contains(rules.price_kind)
    is_header_candidate = (row < rules.header_rows) & ((column == 0) | matches_series)
    return cells.filter(
        is_header_candidate
        | (row == F.col("n_rows") - 1)
        | (column == F.col("n_cols") - 1)
    )


def locate_price_column(
    cells: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the size, header rows and price column of every non-empty sheet.

    The price column is the leftmost one whose headers match the product and price kind. It holds the lows;
    the sheet is ``usable`` if there is a column to its right for the highs.
    """
    return _summarize_sheets(cells, keys, rules).select(*keys, *LAYOUT_COLUMNS)


def extract_last_observation(
    cells: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the midpoint and date from each usable sheet's last non-empty row, even if that row is a footnote."""
    return (
        _summarize_sheets(cells, keys, rules)
        .filter("usable")
        .select(
            *keys,
            (F.col("n_rows") - 1).alias("row_idx"),
            cell_number(F.col("last_low")).alias("low"),
            cell_number(F.col("last_high")).alias("high"),
            normalize_date("last_label").alias("actual_date"),
        )
        .withColumn("value", midpoint(F.col("low"), F.col("high")))
    )


def locate_header_rows(
    cells: DataFrame, keys: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each non-empty column with its sheet's size and header rows, and whether it matches the target series.

    The header rows are unknown until column 0 has been aggregated, so each column collects the candidate
    header rows in which it matches the product or price kind. This needs only one pass over the cells.
    """
    row, text = F.col("row_idx"), F.col("text")
    in_header_range = row.between(0, rules.header_rows - 1)

    def find_last_label_row(label: str) -> Column:
        return F.max(
            F.when(
                in_header_range
                & (F.col("col_idx") == 0)
                & contains_ignore_case(text, label),
                row,
            )
        )

    def collect_matching_rows(keyword: str) -> Column:
        return F.collect_set(F.when(in_header_range & text.contains(keyword), row))

    columns = (
        filter_non_empty_cells(cells)
        .groupBy(*keys, "col_idx")
        .agg(
            F.max(row).alias("last_row"),
            F.max_by(text, row).alias("last_text"),
            F.max(F.when(text.contains(rules.price_kind), row)).alias("last_kind_row"),
            find_last_label_row(rules.market_label).alias("market_row"),
            find_last_label_row(rules.type_label).alias("labelled_type_row"),
            collect_matching_rows(rules.product).alias("product_rows"),
            collect_matching_rows(rules.price_kind).alias("kind_rows"),
        )
    )
    sheet_window = Window.partitionBy(*keys)
    columns = columns.withColumns(
        {
            "n_rows": F.max("last_row").over(sheet_window) + 1,
            "n_cols": F.max("col_idx").over(sheet_window) + 1,
            "market_row": F.max("market_row").over(sheet_window),
            "labelled_type_row": F.max("labelled_type_row").over(sheet_window),
        }
    )
    # If there is no type label, fall back to the sheet's last row as the type header.
    last_row_idx = F.col("n_rows") - 1
    matches_kind = F.when(
        F.col("labelled_type_row").isNull(), F.col("last_kind_row") == last_row_idx
    ).otherwise(F.array_contains("kind_rows", F.col("labelled_type_row")))
    return columns.select(
        *keys,
        "col_idx",
        "n_rows",
        "n_cols",
        "market_row",
        F.coalesce("labelled_type_row", last_row_idx).alias("type_row"),
        is_true(
            F.array_contains("product_rows", F.col("market_row")) & matches_kind
        ).alias("is_wanted"),
        F.when(F.col("last_row") == last_row_idx, F.col("last_text")).alias(
            "bottom_text"
        ),
    )


def _summarize_sheets(cells: DataFrame, keys: Sequence[str], rules: Rules) -> DataFrame:
    """Return each sheet's layout, with the label, low and high cells of its last row."""
    column = F.col("col_idx")
    matching_column = F.when(F.col("is_wanted"), F.col("col_idx"))
    sheet_window = Window.partitionBy(*keys).orderBy(column)
    next_bottom_text = F.when(
        F.lead(column).over(sheet_window) == column + 1,
        F.lead("bottom_text").over(sheet_window),
    )
    return (
        locate_header_rows(cells, keys, rules)
        .withColumn("next_bottom_text", next_bottom_text)
        .groupBy(*keys, "n_rows", "n_cols", "market_row", "type_row")
        .agg(
            F.min(matching_column).alias("price_col"),
            F.max(F.when(column == 0, F.col("bottom_text"))).alias("last_label"),
            F.min_by("bottom_text", matching_column).alias("last_low"),
            F.min_by("next_bottom_text", matching_column).alias("last_high"),
        )
        .withColumn("usable", is_true(F.col("price_col") < F.col("n_cols") - 1))
    )


def select_price_columns(
    cells: DataFrame, layouts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the label, low_text and high_text for the rows of usable sheets."""
    joined = join_sheet_metadata(
        filter_non_empty_cells(cells),
        layouts.filter("usable").select(*keys, "price_col", "n_rows"),
        keys,
    )
    return (
        joined.groupBy(*keys, "lane", "row_idx")
        .agg(*_price_cell_aggregates())
        .drop("lane")
    )


def head_tail_rows(
    cells: DataFrame,
    layouts: DataFrame,
    keys: Sequence[str],
    head: int = 9,
    tail: int = 2,
) -> DataFrame:
    """Return the head and tail rows of each usable sheet's date and price columns. Overlapping rows appear twice."""
    n_rows = F.col("n_rows")
    head_indexes = F.filter(
        F.lit(list(range(head))).cast("array<int>"), lambda row: row < n_rows
    )
    tail_indexes = F.transform(
        F.lit(list(range(-tail, 0))).cast("array<int>"), lambda offset: n_rows + offset
    )
    row_indexes = F.concat(head_indexes, F.filter(tail_indexes, lambda row: row >= 0))
    excerpt = layouts.filter("usable").select(
        *keys, "price_col", F.posexplode(row_indexes).alias("ordinal", "row_idx")
    )
    target_cells = excerpt.withColumn(
        "col_idx", F.explode(F.array(*_price_column_indexes().values()))
    )
    join_keys = [*keys, "row_idx", "col_idx"]
    return (
        with_sheet_join_hint(target_cells)
        .join(
            filter_non_empty_cells(cells).dropDuplicates(join_keys), join_keys, "left"
        )
        .groupBy(*keys, "ordinal", "row_idx")
        .agg(*_price_cell_aggregates())
        .withColumn("mean", safe_midpoint(F.col("low_text"), F.col("high_text")))
    )


def _price_column_indexes() -> dict[str, Column]:
    return {
        "label": F.lit(0),
        "low_text": F.col("price_col"),
        "high_text": F.col("price_col") + 1,
    }


def _price_cell_aggregates() -> list[Column]:
    return [
        F.max(F.when(F.col("col_idx") == idx, F.col("text"))).alias(name)
        for name, idx in _price_column_indexes().items()
    ]


def cell_width(text: Column) -> Column:
    """Return a cell's display width including padding. Empty cells and zeros get only the padding."""
    return F.when(text != "0", F.length(text)).otherwise(0) + WIDTH_PADDING


def column_widths(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the display width of every column up to each sheet's last non-empty column."""
    by_column = filter_non_empty_cells(cells).groupBy(
        *keys, F.col("col_idx").alias("filled_col")
    )
    max_widths = by_column.agg(F.max(cell_width(F.col("text"))).alias("width"))
    previous_col = F.lag("filled_col", default=-1).over(
        Window.partitionBy(*keys).orderBy("filled_col")
    )
    all_columns = max_widths.withColumn("first_col", previous_col + 1).withColumn(
        "col_idx", F.explode(F.sequence("first_col", "filled_col"))
    )
    width = F.when(F.col("col_idx") == F.col("filled_col"), F.col("width")).otherwise(
        WIDTH_PADDING
    )
    return all_columns.select(*keys, "col_idx", width.alias("width"))
