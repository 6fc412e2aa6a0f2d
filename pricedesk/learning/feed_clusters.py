"""Cluster feeds into markets by the similarity of their monthly price returns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions.calendars import month_index
from pricedesk.learning.fitting import feature_vector
from pricedesk.operators.markets import get_front_month_prices
from pricedesk.workspace import materialize


def compute_monthly_log_returns(prices_df: DataFrame) -> DataFrame:
    """Compute the month-over-month log return of each feed's median front-month price."""
    by_feed_month = get_front_month_prices(prices_df).groupBy(
        "feed_id", month_index(F.col("run_date")).alias("month")
    )
    prev_month_window = (
        Window.partitionBy("feed_id").orderBy("month").rangeBetween(-1, -1)
    )
    log_return = F.log("level") - F.log(F.max("level").over(prev_month_window))
    return (
        by_feed_month.agg(F.median("price").alias("level"))
        .select("feed_id", "month", log_return.alias("move"))
        .dropna()
    )


def cluster_feeds(
    prices_df: DataFrame, n_clusters: int = 4, min_returns: int = 6, n_init: int = 3
) -> DataFrame:
    """Assign a k-means ``cluster`` to each feed with at least ``min_returns`` monthly returns, filling gaps with 0.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is kept.
    """
    returns_by_month = F.map_from_entries(
        F.collect_list(F.struct("month", "move"))
    ).alias("moves")
    feeds_df = (
        compute_monthly_log_returns(prices_df)
        .groupBy("feed_id")
        .agg(F.count("*").cast("int").alias("n_moves"), returns_by_month)
    )
    eligible_df = materialize(feeds_df.filter(F.col("n_moves") >= min_returns))
    months = (
        eligible_df.select(F.explode(F.map_keys("moves")).alias("month"))
        .agg(F.collect_set("month"))
        .first()[0]
    )
    if not months:
        return eligible_df.select("feed_id", "n_moves", F.lit(0).alias("cluster"))
    features_df = eligible_df.select(
        "feed_id",
        "n_moves",
        feature_vector(F.col("moves")[month] for month in sorted(months)),
    )
    # The default block solver fails when there are fewer distinct feature vectors than clusters.
    k_means = KMeans(k=n_clusters, solver="row", predictionCol="cluster")
    models = (k_means.setSeed(seed).fit(features_df) for seed in range(n_init))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
