"""Forecast the next daily price and the upcoming contract price.

Both models predict the ratio to a recent baseline price that is robust to outliers. This lets a single
model handle feeds at any price level, including feeds not seen in training.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions.calendars import month_index
from pricedesk.functions.dates import parse_date_key
from pricedesk.functions.numbers import array_median
from pricedesk.learning.fitting import (
    feature_vector,
    fit_huber_regression,
    clipped_log_ratio,
    with_scaled_prediction,
)
from pricedesk.operators.book import CONTRACT
from pricedesk.operators.markets import get_front_month_prices
from pricedesk.operators.series import feed_window, build_forward_curves
from pricedesk.workspace import materialize

# Clip log-ratio features to these limits so that one bad historical price cannot distort a feed's forecast.
_DAILY_LIMIT, _MONTHLY_LIMIT = 0.08, 0.3
_DAILY_LAGS = 6
# (1-based start, length) slices of the spot prices preceding a month, ordered newest first.
_SPOT_WINDOWS = ((1, 3), (4, 5), (9, 5), (14, 8))


def forecast_daily_price(
    prices: DataFrame, cutoff: date, model_path: str | None = None
) -> DataFrame:
    """Return each current-month price on or after ``cutoff`` with a forecast based on the feed's prior days.

    The features capture recent momentum and, at a month rollover, the latest spread.
    """
    lags = [F.col("lags")[index] for index in range(_DAILY_LAGS)]
    median = array_median(F.slice("lags", 1, 3))
    anchor = F.when(
        F.abs(clipped_log_ratio(lags[0], median, _DAILY_LIMIT)) < _DAILY_LIMIT, lags[0]
    ).otherwise(median)
    is_rollover = month_index(F.col("run_date")) > month_index(
        F.lag("run_date").over(feed_window())
    )
    lag_columns = {
        "lags": F.array(
            *(
                F.lag("m0", index + 1).over(feed_window())
                for index in range(_DAILY_LAGS)
            )
        ),
        "rolled_to": F.when(is_rollover, F.lag("m1").over(feed_window())),
    }
    daily_prices = (
        build_forward_curves(prices)
        .dropna(subset="m0")
        .withColumns(lag_columns)
        .filter(lags[0].isNotNull())
    )
    dataset = materialize(
        daily_prices.withColumn("anchor", anchor).select(
            "feed_id",
            "run_date",
            F.col("m0").alias("price"),
            lags[0].alias("previous_price"),
            "anchor",
            feature_vector(
                clipped_log_ratio(price, F.col("anchor"), _DAILY_LIMIT)
                for price in (*lags, F.col("rolled_to"))
            ),
            (F.log("m0") - F.log("anchor")).alias("label"),
        )
    )
    is_train = F.col("run_date") < cutoff
    model = fit_huber_regression(dataset.filter(is_train), model_path)
    forecasts = with_scaled_prediction(model, dataset.filter(~is_train), "forecast")
    return forecasts.select(
        "feed_id", "run_date", "price", "previous_price", "forecast"
    )


def predict_contract_price(
    prices: DataFrame, cutoff: date, model_path: str | None = None
) -> DataFrame:
    """Return each monthly contract price from ``cutoff`` onward with a prediction based on data before that month."""
    anchor = F.col("anchor")
    medians = [
        array_median(F.slice("spots", start, length)) for start, length in _SPOT_WINDOWS
    ]
    contracts = _contracts_with_spots(prices).dropna(
        subset=["previous_contract", "spots"]
    )
    dataset = materialize(
        contracts.withColumn("anchor", array_median(F.slice("spots", 1, 8))).select(
            "feed_id",
            "month",
            "contract",
            "previous_contract",
            anchor,
            feature_vector(
                clipped_log_ratio(price, anchor, _MONTHLY_LIMIT)
                for price in (*medians, F.col("previous_contract"))
            ),
            (F.log("contract") - F.log(anchor)).alias("label"),
        )
    )
    is_train = F.col("month") < cutoff
    model = fit_huber_regression(dataset.filter(is_train), model_path)
    predictions = with_scaled_prediction(model, dataset.filter(~is_train), "predicted")
    return predictions.select(
        "feed_id", "month", "contract", "previous_contract", "predicted"
    )


def _contracts_with_spots(prices: DataFrame) -> DataFrame:
    """Return the contract price per feed and month, with the previous contract and the latest prior ``spots``."""
    contracts = (
        prices.filter(
            (F.col("ordinal") == CONTRACT) & F.col("reference_date").endswith("01")
        )
        .groupBy("feed_id", parse_date_key(F.col("reference_date")).alias("month"))
        .agg(F.max_by("price", "run_date").alias("contract"))
        .dropna(subset="month")
    )
    lookback_rows = sum(length for _, length in _SPOT_WINDOWS)
    recent_prices = F.reverse(
        F.collect_list("price").over(feed_window().rowsBetween(1 - lookback_rows, 0))
    )
    spots = get_front_month_prices(prices).select(
        "feed_id", "run_date", recent_prices.alias("spots")
    )
    # As-of join via union: a contract sorts before the spot price dated the first day of its month.
    timeline = Window.partitionBy("feed_id").orderBy(
        F.coalesce("month", "run_date"), F.col("month").isNull()
    )
    preceding_rows = timeline.rowsBetween(Window.unboundedPreceding, -1)
    return (
        contracts.unionByName(spots, allowMissingColumns=True)
        .select(
            "feed_id",
            "month",
            "contract",
            F.last("contract", ignorenulls=True)
            .over(preceding_rows)
            .alias("previous_contract"),
            F.last("spots", ignorenulls=True).over(preceding_rows).alias("spots"),
        )
        .dropna(subset="month")
    )
