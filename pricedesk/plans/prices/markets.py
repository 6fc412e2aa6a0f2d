"""Jobs that compare prices across feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators import markets, mirrors
from pricedesk.operators.book import valid_prices
from pricedesk.sources.tables import read_table


def hub_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each hub's feeds into a consensus price and price range."""
    prices = valid_prices(read_table(spark, data_dir, "price_history"))
    return markets.hub_consensus(prices, read_table(spark, data_dir, "feeds"))


def feed_correlations(
    spark: SparkSession, data_dir: str, min_days: int = 20
) -> DataFrame:
    """Compute correlations between feeds of the same hub, for choosing a fallback during an outage."""
    prices = valid_prices(read_table(spark, data_dir, "price_history"))
    return markets.feed_correlations(
        prices, read_table(spark, data_dir, "feeds"), min_days
    )


def top_daily_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each day's largest current-month price moves across all feeds."""
    return markets.top_daily_movers(
        valid_prices(read_table(spark, data_dir, "price_history")), count
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per month and marker across all feeds, for setting validation thresholds."""
    return markets.approx_price_quantiles(
        valid_prices(read_table(spark, data_dir, "price_history"))
    )


def mirrored_feed_groups(
    spark: SparkSession, data_dir: str, min_days: int = 20
) -> DataFrame:
    """Find groups of feeds that republish one another, so they are not counted as independent sources."""
    return mirrors.find_mirrored_feed_groups(
        read_table(spark, data_dir, "price_history"), min_days
    )
