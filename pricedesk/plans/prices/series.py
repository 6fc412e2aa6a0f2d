"""Jobs that analyze each feed's price time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators import series
from pricedesk.operators.book import current_entries, valid_prices
from pricedesk.sources.tables import read_table


def forward_curve_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spreads between the three delivery months and the direction of the forward curve."""
    return series.forward_curve_spreads(_read_valid_prices(spark, data_dir))


def filled_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each marker's price over every business day."""
    return series.filled_price_calendar(
        current_entries(read_table(spark, data_dir, "price_history"))
    )


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each marker's monthly open, high, low, close (OHLC) and average price."""
    return series.monthly_price_bars(_read_valid_prices(spark, data_dir))


def rolling_price_stats(
    spark: SparkSession, data_dir: str, window_days: int = 28
) -> DataFrame:
    """Compute the rolling average, range and volatility of the daily markers, over four weeks by default."""
    return series.rolling_price_stats(_read_valid_prices(spark, data_dir), window_days)


def price_spikes(
    spark: SparkSession, data_dir: str, reach: int = 3, tolerance: float = 0.1
) -> DataFrame:
    """Compare daily prices with neighbouring values and flag outliers that suggest typos or unit errors."""
    return series.price_spikes(_read_valid_prices(spark, data_dir), reach, tolerance)


def rolled_front_month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous front-month price index that does not jump when the delivery month rolls over."""
    return series.rolled_front_month_index(_read_valid_prices(spark, data_dir))


def weekly_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each weekly spot price with the daily prices of the same week."""
    return series.weekly_daily_reconciliation(_read_valid_prices(spark, data_dir))


def contract_spot_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basis between each daily spot price and the monthly contract price in effect that day."""
    return series.contract_spot_basis(_read_valid_prices(spark, data_dir))


def smoothed_prices(
    spark: SparkSession, data_dir: str, weight: float = 0.3, band: float = 0.2
) -> DataFrame:
    """Apply exponential smoothing to each daily series, limiting the influence of any single outlier."""
    return series.smoothed_prices(_read_valid_prices(spark, data_dir), weight, band)


def _read_valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_prices(read_table(spark, data_dir, "price_history"))
