"""Predict which newly entered daily prices are likely to be corrected later."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions.numbers import array_median, is_finite, is_valid_price
from pricedesk.learning.fitting import (
    feature_vector,
    fit,
    clipped_log_ratio,
    with_probability,
    build_binary_classifier,
)
from pricedesk.operators.book import BOOK_KEY, DAILY_ORDINALS
from pricedesk.operators.latest import ENTRY_ORDER
from pricedesk.workspace import materialize

# A first entry is labelled wrong if its absolute error exceeds the final price divided by this value.
ERROR_TOLERANCE_DIVISOR = 50

_MAX_DISTANCE = 0.15


def score_entry_errors(
    history_df: DataFrame, cutoff: date, model_path: str | None = None
) -> DataFrame:
    """Return each day's first entry from ``cutoff`` onward with an error ``score`` (0 to 1) and its ``wrong`` label.

    Features use only data available when the entry was recorded: the price's distance from the same
    marker's recent prices and from the closest-priced other delivery month on the same day.
    """
    entry = F.struct(*ENTRY_ORDER, "price")
    first_entries_df = (
        history_df.filter(F.col("ordinal").isin(*DAILY_ORDINALS))
        .groupBy(*BOOK_KEY)
        .agg(F.min(entry).alias("first"), F.max(entry).price.alias("final"))
        .select(*BOOK_KEY, "first.*", "final")
    )
    price = F.col("price")
    final_price = F.col("final")
    past_dist = F.col("from_past")
    curve_dist = F.col("from_curve")
    features = [
        past_dist,
        curve_dist,
        F.least(past_dist, curve_dist),
        F.when(curve_dist.isNull(), past_dist),
        price <= 0,
    ]
    labelled_df = materialize(
        _with_distances(first_entries_df)
        .filter(is_finite(price) & is_valid_price(final_price))
        .select(
            "entry_id",
            "run_date",
            feature_vector(features),
            (ERROR_TOLERANCE_DIVISOR * F.abs(price - final_price) > final_price)
            .cast("double")
            .alias("label"),
        )
    )
    is_train = F.col("run_date") < cutoff
    model = fit(
        build_binary_classifier().setStandardization(True),
        labelled_df.filter(is_train),
        model_path,
    )
    scored_df = with_probability(model, labelled_df.filter(~is_train), "score")
    return scored_df.select("entry_id", (F.col("label") == 1).alias("wrong"), "score")


def _with_distances(first_entries_df: DataFrame) -> DataFrame:
    """Add ``from_past`` and ``from_curve`` distances from 0 (equal) to 1 (far), or null without a reference price."""

    def scaled_distance(reference_price: Column) -> Column:
        return (
            F.abs(clipped_log_ratio(F.col("price"), reference_price, _MAX_DISTANCE))
            / _MAX_DISTANCE
        )

    valid_price = F.when(is_valid_price(F.col("price")), F.col("price"))
    entry_window = Window.partitionBy("feed_id", "ordinal").orderBy(*ENTRY_ORDER)
    context_cols = {
        "past": F.array(
            *(F.lag(valid_price, offset).over(entry_window) for offset in (1, 2, 3))
        ),
        "curve": F.collect_list(
            F.struct("ordinal", "recorded_at", valid_price.alias("price"))
        ).over(Window.partitionBy("feed_id", "run_date")),
    }
    known_curve = F.filter(
        "curve",
        lambda point: (point.ordinal != F.col("ordinal"))
        & (point.recorded_at <= F.col("recorded_at")),
    )
    # Each feed has three rows per day here, so a single shuffle by feed can serve both windows.
    return (
        first_entries_df.repartition("feed_id")
        .withColumns(context_cols)
        .withColumn("usual", array_median(F.col("past")))
        .withColumns(
            {
                "from_past": scaled_distance(F.col("usual")),
                "from_curve": F.array_min(
                    F.transform(known_curve.price, scaled_distance)
                ),
            }
        )
    )
