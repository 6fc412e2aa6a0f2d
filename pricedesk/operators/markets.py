"""Cross-feed analytics. ``prices`` is the output of ``valid_prices``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions.calendars import (
    business_day_index,
    is_business_day,
    month_start,
)
from pricedesk.operators.book import FRONT_MONTH
from pricedesk.operators.series import feed_window
from pricedesk.operators.skew import median_of_counts, prepare_for_skew_join

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def get_front_month_prices(prices: DataFrame) -> DataFrame:
    """Return the front-month (current-month) price for each feed and day."""
    return prices.filter(F.col("ordinal") == FRONT_MONTH).select(
        "feed_id", "run_date", "price"
    )


def with_hub(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add each feed's ``hub``, dropping rows whose feed has no hub."""
    return df.join(feeds.select("feed_id", "hub").dropna(), "feed_id")


def hub_consensus(prices: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute the median and range of feed prices per hub, day and marker.

    Prices are pre-aggregated into distinct values with counts, which keeps the sort small for hubs with many feeds.
    """
    keys = ["hub", "run_date", "ordinal"]
    grouped_by_price = with_hub(prices, feeds).groupBy(*keys, "price")
    consensus = median_of_counts(
        grouped_by_price.agg(
            F.count("*").alias("count"), F.min("feed_id").alias("feed_id")
        ),
        keys,
        "price",
        F.sum("count").cast("int").alias("n_feeds"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.min_by("feed_id", "price").alias("low_feed_id"),
        F.max_by("feed_id", "price").alias("high_feed_id"),
    ).withColumnRenamed("median", "consensus")
    return consensus.select(
        *keys, "n_feeds", "consensus", "low", "high", "low_feed_id", "high_feed_id"
    )


def top_daily_movers(prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest relative moves in the front-month price for each day."""
    previous_price = F.col("previous_price")
    moves = (
        get_front_month_prices(prices)
        .withColumn("previous_price", F.lag("price").over(feed_window()))
        .filter(previous_price.isNotNull())
        .withColumn("move", (F.col("price") - previous_price) / previous_price)
    )
    # Spark applies the rank limit in every task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("run_date").orderBy(F.abs("move").desc(), "feed_id")
    )
    ranked = moves.select(
        "run_date", rank.alias("place"), "feed_id", "price", "previous_price", "move"
    )
    return ranked.filter(F.col("place") <= top_n)


def approx_price_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate price quantiles across all feeds per month and marker, with relative rank error of ``1 / accuracy``."""
    quantiles = prices.groupBy(
        month_start(F.col("run_date")).alias("month"), "ordinal"
    ).agg(
        F.count("*").alias("n"),
        F.percentile_approx("price", list(QUANTILES.values()), accuracy).alias("at"),
    )
    return quantiles.withColumns(
        {name: F.col("at")[index] for index, name in enumerate(QUANTILES)}
    ).drop("at")


def feed_correlations(
    prices: DataFrame, feeds: DataFrame, min_days: int = 20, block_size: int = 128
) -> DataFrame:
    """Compute the correlation of daily returns for each pair of feeds in a hub with at least ``min_days`` in common.

    The output has one row per pair, so it is quadratic in hub size. A blocked self-join avoids shuffling
    anything larger: each feed's series is packed into one row, each hub is split into blocks of about
    ``block_size`` feeds, and each block pair is a join key whose daily returns are aggregated within the join task.
    """
    series = _assign_blocks(
        with_hub(_build_return_series(prices, min_days), feeds), feeds, block_size
    )
    block = F.col("block")
    n_blocks = F.col("n_blocks")
    left = series.withColumns(
        {"low_block": block, "high_block": F.explode(F.sequence(block, n_blocks - 1))}
    )
    right = series.withColumns(
        {"low_block": F.explode(F.sequence(F.lit(0), block)), "high_block": block}
    )
    join_keys = ["hub", "low_block", "high_block"]
    feed = F.struct("block", "feed_id", "first_day", "returns")
    a, b = F.col("a"), F.col("b")
    pairs = left.select(*join_keys, feed.alias("a")).join(
        right.select(*join_keys, feed.alias("b")).hint("merge"), join_keys
    )
    aligned_returns = (
        pairs.filter((a.block < b.block) | (a.feed_id < b.feed_id))
        .select("*", F.posexplode(a.returns).alias("offset", "x"))
        .withColumn("y", F.get(b.returns, F.col("offset") + a.first_day - b.first_day))
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return (
        aligned_returns.groupBy(
            F.least(a.feed_id, b.feed_id).alias("feed_a"),
            F.greatest(a.feed_id, b.feed_id).alias("feed_b"),
            "hub",
        )
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.when(has_variance, correlation).alias("correlation"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def _build_return_series(prices: DataFrame, min_days: int) -> DataFrame:
    """Build each feed's ``returns`` array over consecutive business days from ``first_day``, with nulls for gaps."""
    day = F.col("day")
    window = Window.partitionBy("feed_id").orderBy(day)
    daily_return = F.when(
        F.lag(day).over(window) == day - 1,
        F.col("price") / F.lag("price").over(window) - 1,
    )
    returns = (
        get_front_month_prices(prices)
        .filter(is_business_day(F.col("run_date")))
        .withColumn("day", business_day_index(F.col("run_date")))
        .withColumn("change", daily_return)
        .dropna(subset="change")
        .withColumn("skipped", F.coalesce(day - F.lag(day).over(window) - 1, F.lit(0)))
    )
    padded = F.array_append(
        F.array_repeat(F.lit(None).cast("double"), F.col("skipped")), F.col("change")
    )
    segments = F.sort_array(F.collect_list(F.struct(day, padded.alias("padded"))))
    series = returns.groupBy("feed_id").agg(
        F.count("*").alias("n_returns"),
        F.min(day).alias("first_day"),
        F.flatten(segments.padded).alias("returns"),
    )
    return series.filter(F.col("n_returns") >= min_days)


def _assign_blocks(series: DataFrame, feeds: DataFrame, block_size: int) -> DataFrame:
    hubs = feeds.groupBy("hub").agg(F.ceil(F.count("*") / block_size).alias("n_blocks"))
    return series.join(prepare_for_skew_join(hubs), "hub").withColumn(
        "block", F.pmod(F.xxhash64("feed_id"), "n_blocks")
    )
