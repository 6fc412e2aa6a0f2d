"""Time series analytics on each feed's prices.

``prices`` is the output of ``valid_prices``: one row per feed, day and marker. Window partition sizes
are bounded by a feed's number of days, regardless of the size of the underlying log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricedesk.functions.calendars import (
    business_days,
    is_business_day,
    friday_on_or_before,
    month_index,
    month_start,
    week_start,
)
from pricedesk.functions.columns import is_true
from pricedesk.functions.dates import parse_date_key
from pricedesk.functions.numbers import array_median, is_valid_price
from pricedesk.operators.book import (
    CONTRACT,
    DAILY_ORDINALS,
    FRONT_MONTH,
    WEEKLY_SPOT,
    series_window,
)
from pricedesk.rules import FRIDAY

SERIES_KEY = ("feed_id", "ordinal", "run_date")
CURVE_COLUMNS = tuple(f"m{ordinal}" for ordinal in DAILY_ORDINALS)


def feed_window() -> WindowSpec:
    """Return a window partitioned by feed and ordered by ascending run date."""
    return Window.partitionBy("feed_id").orderBy("run_date")


def filter_daily_markers(prices: DataFrame) -> DataFrame:
    """Return the daily prices of the three delivery months."""
    return prices.filter(F.col("ordinal").isin(*DAILY_ORDINALS)).select(
        *SERIES_KEY, "price"
    )


def build_forward_curves(prices: DataFrame) -> DataFrame:
    """Pivot the delivery months into columns m0, m1 and m2, with one row per feed and day."""
    month_prices = (
        F.max(F.when(F.col("ordinal") == ordinal, F.col("price"))).alias(name)
        for ordinal, name in zip(DAILY_ORDINALS, CURVE_COLUMNS)
    )
    return (
        filter_daily_markers(prices).groupBy("feed_id", "run_date").agg(*month_prices)
    )


def forward_curve_spreads(prices: DataFrame) -> DataFrame:
    """Compute daily spreads between adjacent delivery months and classify the shape of the curve."""
    near = F.col("m1") - F.col("m0")
    far = F.col("m2") - F.col("m1")
    shape = (
        F.when((near > 0) & (far > 0), "contango")
        .when((near < 0) & (far < 0), "backwardation")
        .when((near == 0) & (far == 0), "flat")
        .when(near.isNotNull() & far.isNotNull(), "mixed")
    )
    return build_forward_curves(prices).withColumns(
        {"spread_1": near, "spread_2": far, "shape": shape}
    )


def filled_price_calendar(entries: DataFrame) -> DataFrame:
    """Forward-fill prices from ``current_entries`` over every business day up to the feed's last entry."""
    valid_entries = entries.withColumn(
        "feed_end", F.max("run_date").over(Window.partitionBy("feed_id"))
    ).filter(is_valid_price(F.col("price")))
    valid_until = F.coalesce(
        F.date_sub(F.lead("run_date").over(series_window()), 1), "feed_end"
    )
    return (
        valid_entries.withColumn("holds_until", valid_until)
        .withColumn(
            "business_day",
            F.explode(business_days(F.col("run_date"), F.col("holds_until"))),
        )
        .select(
            "feed_id",
            "ordinal",
            "business_day",
            "price",
            F.col("run_date").alias("source_date"),
            F.datediff("business_day", "run_date").alias("age_days"),
        )
    )


def monthly_price_bars(prices: DataFrame) -> DataFrame:
    """Compute monthly OHLC bars per series, with the mean and its ratio to the previous month's mean."""
    bars = prices.groupBy(
        "feed_id", "ordinal", month_start(F.col("run_date")).alias("month")
    ).agg(
        F.count("*").cast("int").alias("n_days"),
        F.min_by("price", "run_date").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "run_date").alias("close"),
        F.avg("price").alias("mean"),
    )
    previous_month_window = (
        Window.partitionBy("feed_id", "ordinal")
        .orderBy(month_index(F.col("month")))
        .rangeBetween(-1, -1)
    )
    return bars.withColumn(
        "mean_ratio", F.col("mean") / F.max("mean").over(previous_month_window)
    )


def rolling_price_stats(prices: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute the rolling mean, range and volatility of the daily markers over ``window_days`` calendar days."""
    log_return = F.log(F.col("price") / F.lag("price").over(series_window()))
    rolling_window = (
        Window.partitionBy("feed_id", "ordinal")
        .orderBy("day")
        .rangeBetween(1 - window_days, 0)
    )
    daily_returns = filter_daily_markers(prices).withColumns(
        {"log_return": log_return, "day": F.unix_date("run_date")}
    )
    return daily_returns.select(
        *SERIES_KEY,
        "log_return",
        F.count("*").over(rolling_window).cast("int").alias("n_days"),
        F.avg("price").over(rolling_window).alias("mean"),
        F.min("price").over(rolling_window).alias("low"),
        F.max("price").over(rolling_window).alias("high"),
        F.stddev_samp("log_return").over(rolling_window).alias("volatility"),
    )


def price_spikes(
    prices: DataFrame, reach: int = 3, tolerance: float = 0.1
) -> DataFrame:
    """Flag spikes by comparing each daily price with the median of up to ``reach`` prices on either side."""
    offsets = [offset for offset in range(-reach, reach + 1) if offset]
    neighbours = F.array(
        *(F.lag("price", offset).over(series_window()) for offset in offsets)
    )
    return (
        filter_daily_markers(prices)
        .withColumn("neighbours", neighbours)
        .withColumn("usual", array_median(F.col("neighbours")))
        .withColumn("ratio", F.col("price") / F.col("usual"))
        .withColumn(
            "spike", is_true(~F.col("ratio").between(1 - tolerance, 1 + tolerance))
        )
        .drop("neighbours")
    )


def rolled_front_month_index(prices: DataFrame, base: float = 100.0) -> DataFrame:
    """Build a roll-adjusted front-month index by chaining daily price ratios of the same delivery month."""
    curves = build_forward_curves(prices).dropna(subset="m0")
    previous_curve = F.lag(
        F.struct("run_date", F.array(*CURVE_COLUMNS).alias("curve"))
    ).over(feed_window())
    months_rolled = month_index(F.col("run_date")) - month_index(
        F.col("before.run_date")
    )
    factors = curves.withColumn("before", previous_curve).select(
        "feed_id",
        "run_date",
        F.col("m0").alias("price"),
        (F.col("m0") / F.get("before.curve", months_rolled)).alias("factor"),
    )
    return factors.withColumn(
        "index_level",
        base * F.product(F.coalesce("factor", F.lit(1.0))).over(feed_window()),
    )


def weekly_daily_reconciliation(prices: DataFrame) -> DataFrame:
    """Compare each weekly spot price with the front-month prices of the Monday to Friday it covers."""
    day = F.col("run_date")
    is_weekly = F.col("ordinal") == WEEKLY_SPOT
    is_daily = (F.col("ordinal") == FRONT_MONTH) & is_business_day(day)
    friday = F.when(is_weekly, friday_on_or_before(day)).otherwise(
        F.date_add(week_start(day), FRIDAY)
    )
    weekly = F.max_by("price", F.when(is_weekly, day))
    daily = F.when(is_daily, F.col("price"))
    return (
        prices.filter(is_weekly | is_daily)
        .groupBy("feed_id", friday.alias("friday"))
        .agg(
            weekly.alias("weekly"),
            F.count(daily).cast("int").alias("n_days"),
            F.avg(daily).alias("daily_mean"),
            (weekly / F.avg(daily)).alias("ratio"),
            (~weekly.between(F.min(daily), F.max(daily))).alias("outside"),
        )
        .dropna(subset="weekly")
    )


def contract_spot_basis(prices: DataFrame) -> DataFrame:
    """Compute the basis between each front-month price and the contract price in effect on that day.

    This is an as-of join, implemented as a window over each feed's combined contract and spot prices.
    """
    is_spot = F.col("ordinal") == FRONT_MONTH
    events = prices.filter(F.col("ordinal").isin(FRONT_MONTH, CONTRACT)).withColumn(
        "start", F.when(~is_spot, parse_date_key(F.col("reference_date")))
    )
    contract = F.when(
        F.col("start").isNotNull(), F.struct("start", "run_date", "price")
    )
    active_contract = F.max(contract).over(
        Window.partitionBy("feed_id").orderBy(F.greatest("start", "run_date"))
    )
    return (
        events.withColumn("in_force", active_contract)
        .filter(is_spot)
        .select(
            "feed_id",
            "run_date",
            F.col("price").alias("spot"),
            F.col("in_force.start").alias("contract_start"),
            F.col("in_force.price").alias("contract"),
            (F.col("price") - F.col("in_force.price")).alias("basis"),
        )
    )


def smoothed_prices(
    prices: DataFrame, alpha: float = 0.3, clip_ratio: float = 0.2
) -> DataFrame:
    """Apply exponential smoothing, first clipping each price to within ``clip_ratio`` of the previous level.

    Each step depends on the previous one, so every series is collected into an array and folded in date order.
    """

    def append_level(acc: Column, price: Column) -> Column:
        level = F.try_element_at(acc, F.lit(-1))
        clipped = F.least(
            F.greatest(price, (1 - clip_ratio) * level), (1 + clip_ratio) * level
        )
        return F.concat(
            acc, F.array(F.coalesce((1 - alpha) * level + alpha * clipped, price))
        )

    observations = F.sort_array(F.collect_list(F.struct("run_date", "price")))
    series = (
        filter_daily_markers(prices)
        .groupBy("feed_id", "ordinal")
        .agg(observations.alias("days"))
    )
    levels = F.aggregate("days.price", F.array().cast("array<double>"), append_level)
    rows = F.inline(F.arrays_zip("days.run_date", "days.price", levels)).alias(
        "run_date", "price", "smoothed"
    )
    return series.select("feed_id", "ordinal", rows)
