"""Jobs that train models on the archive. Rows before ``cutoff`` are the training set; later rows are the test set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricedesk.learning import (
    entry_errors,
    feed_clusters,
    forecasts,
    page_kinds,
    reworded_prices,
    sheet_layouts,
)
from pricedesk.operators.book import valid_prices
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sources.tables import read_table
from pricedesk.workspace import new_scratch_path


def forecast_daily_price(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2023, 9, 1),
) -> DataFrame:
    """Forecast each feed's next current-month price with a saved model, as a fallback for a late report."""
    prices = valid_prices(read_table(spark, data_dir, "price_history"))
    return forecasts.forecast_daily_price(
        prices,
        cutoff,
        f"{out_dir or new_scratch_path(spark, 'models')}/daily_price_model",
    )


def predict_contract_price(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 8, 1)
) -> DataFrame:
    """Predict each month's contract price from the preceding spot prices."""
    return forecasts.predict_contract_price(
        valid_prices(read_table(spark, data_dir, "price_history")), cutoff
    )


def score_entry_errors(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 9, 1)
) -> DataFrame:
    """Score newly entered daily prices for likely errors, using a model trained on past corrections."""
    return entry_errors.score_entry_errors(
        read_table(spark, data_dir, "price_history"), cutoff
    )


def cluster_feeds(spark: SparkSession, data_dir: str, n_clusters: int = 4) -> DataFrame:
    """Cluster feeds into markets by their month-over-month price changes."""
    return feed_clusters.cluster_feeds(
        valid_prices(read_table(spark, data_dir, "price_history")), n_clusters
    )


def classify_report_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = date(2024, 3, 1),
) -> DataFrame:
    """Classify report pages by content with a saved model, so they can be identified when titles change."""
    pages = read_table(spark, data_dir, "report_pages")
    labels = read_table(spark, data_dir, "page_labels")
    model_path = f"{out_dir or new_scratch_path(spark, 'models')}/page_kind_model"
    return page_kinds.classify_report_pages(pages, labels, cutoff, model_path)


def recover_reworded_prices(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 3, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Extract contract prices from reworded notices, using a model trained on notices that match known phrases."""
    return reworded_prices.recover_reworded_prices(
        read_table(spark, data_dir, "report_pages"), cutoff, rules
    )


def infer_sheet_layouts(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2023, 7, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Locate the spot column in sheets with renamed, moved or missing headers, using a model trained on valid ones."""
    sheets = read_table(spark, data_dir, "archived_sheets")
    cells = read_table(spark, data_dir, "sheet_cells")
    return sheet_layouts.infer_sheet_layouts(sheets, cells, cutoff, rules)
