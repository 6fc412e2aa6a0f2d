"""Skew-resistant joins, window operations and medians for groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.workspace import Store, materialize, get_task_count

SALT_BUCKETS = 64
# Limit on both the keys that ``adaptive_salted_join`` salts and the salt buckets per key.
# No key beyond this limit can hold more than 1/16,384 of the rows.
MAX_HOT_KEYS = 1 << 14


def salt_bucket(*columns: str, lanes: Column | int = SALT_BUCKETS) -> Column:
    """Return a deterministic salt that distributes a group's rows over ``lanes`` buckets."""
    return F.pmod(F.xxhash64(*columns), F.lit(lanes)).cast("int")


def prepare_for_skew_join(groups: DataFrame) -> DataFrame:
    """Rebalance an aggregate so that adaptive query execution (AQE) can handle skew in its next join.

    AQE splits a skewed partition only if both join inputs come directly from a shuffle. An aggregate
    on the join key is already partitioned by that key, so it would otherwise be joined without one.
    """
    return groups.hint("rebalance")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark estimates ``df`` to be small enough for a broadcast join, which avoids key skew."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join to be a sort-merge join, so that neither side is broadcast through the driver.

    Spark decides to broadcast based on compressed size and ignores the rows that ``explode`` adds. A table of arrays,
    replicated rows or similar keys can therefore exhaust driver memory despite a small size estimate.
    """
    return df.hint("merge")


def look_up(df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Left join ``df``, which may be skewed on any key, with a lookup table of one row per key.

    If the lookup table is too large to broadcast, the join is salted with a few buckets per task. Lookup rows are
    replicated only for the (key, salt) pairs that occur, which takes a second pass over two columns of ``df``.
    """
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, key, "left")
    salted = df.withColumn(
        "lane", F.pmod(F.xxhash64(salt_by), F.lit(4 * get_task_count(df.sparkSession)))
    )
    replicated = salted.select(key, "lane").distinct().join(lookup_df, key)
    return salted.join(replicated, [key, "lane"], "left").drop("lane")


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    lanes: Column | int = SALT_BUCKETS,
) -> DataFrame:
    """Perform a salted inner or left join of ``df``, with a few hot keys, to ``groups``, with a few rows per key.

    ``groups`` is replicated for each salt bucket and is never broadcast. If many keys have few rows, pass the
    bucket count ``lanes`` as an expression of the join keys.
    """
    replicated = force_shuffle_join(
        groups.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(lanes).cast("int") - 1))
        )
    )
    return (
        df.withColumn("lane", salt_bucket(salt_by, lanes=lanes))
        .join(replicated, [*keys, "lane"], how)
        .drop("lane")
    )


def adaptive_salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    how: str = "inner",
    lane_rows: int = 1024,
    store: Store = materialize,
    counts: DataFrame | None = None,
    bulky: bool = False,
) -> DataFrame:
    """Perform an inner or left join that gives each hot key in ``df`` one salt bucket per ``lane_rows`` rows.

    Unlike AQE skew handling, this uses row counts rather than compressed bytes and needs no session setting. It costs
    an extra pass over the key column, unless ``counts`` provides the ``count`` of each key. At most ``MAX_HOT_KEYS``
    pairs of numbers are broadcast. The salt is derived from the partition ID, so it also distributes identical rows
    and is stable across task retries. Set ``bulky`` to shuffle ``groups`` regardless of its estimated size.
    """
    is_hot_key = F.col("count") > lane_rows
    count_source, row_count = (
        (df, F.count("*"))
        if counts is None
        else (counts.filter(is_hot_key), F.sum("count"))
    )
    hot_key_counts = (
        count_source.groupBy(F.xxhash64(key).alias("key_hash"))
        .agg(row_count.alias("count"))
        .filter(is_hot_key)
    )
    n_hot_key_buckets = (
        F.least(F.ceil(F.col("count") / lane_rows), F.lit(MAX_HOT_KEYS))
        .cast("int")
        .alias("n_lanes")
    )
    hot_keys = store(
        hot_key_counts.orderBy(F.desc("count"), "key_hash")
        .limit(MAX_HOT_KEYS)
        .select("key_hash", n_hot_key_buckets)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(
            F.broadcast(hot_keys), F.xxhash64(key) == F.col("key_hash"), "left"
        )
        return joined.withColumn("lane", salt).drop("key_hash", "n_lanes")

    n_buckets = F.coalesce("n_lanes", F.lit(1))
    replicated = add_salt(groups, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    replicated = force_shuffle_join(replicated) if bulky else replicated
    return (
        add_salt(df, F.spark_partition_id() % n_buckets)
        .join(replicated, [key, "lane"], how)
        .drop("lane")
    )


def with_group_stats(df: DataFrame, keys: Sequence[str], member_col: str) -> DataFrame:
    """Add each group's row count as ``size`` and minimum ``member_col`` as ``least``, using salted aggregation."""
    salted = df.withColumn("lane", salt_bucket(member_col))
    bucket_stats = salted.groupBy(*keys, "lane").agg(
        F.count("*").alias("size"), F.min(member_col).alias("least")
    )
    group_window = Window.partitionBy(*keys)
    group_stats = bucket_stats.withColumns(
        {
            "size": F.sum("size").over(group_window),
            "least": F.min("least").over(group_window),
        }
    )
    return salted.join(force_shuffle_join(group_stats), [*keys, "lane"]).drop("lane")


def with_range_segments(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``stretch``, the range partition ID, which splits each key's ordered rows into contiguous segments.

    Range boundaries adapt to any distribution of keys and times. They are stable within one action,
    including task retries, but not across actions, so materialize any result that depends on them.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        "stretch", F.spark_partition_id()
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Sequence[str],
    store: Store = materialize,
) -> DataFrame:
    """Add ``previous``, a struct of ``lag_cols`` from the key's preceding row, or null for its first row.

    Equivalent to ``lag`` without a window over the whole key. The lag is computed within each range segment, and
    a second window covers only each segment's first and last rows. ``order_by`` must be unique within a key.
    """
    current = F.struct(*lag_cols)
    segment_window = Window.partitionBy(*keys, "stretch").orderBy(*order_by)
    window_cols = {
        "previous": F.lag(current).over(segment_window),
        "closes": F.lead("stretch").over(segment_window).isNull(),
    }
    lagged = store(
        with_range_segments(df, keys, order_by).withColumns(window_cols).drop("stretch")
    )
    is_segment_start = F.col("previous").isNull()
    segment_starts = (
        lagged.filter(is_segment_start | F.col("closes"))
        .withColumn(
            "across", F.lag(current).over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(is_segment_start)
        .select(*df.columns, F.col("across").alias("previous"))
    )
    return (
        lagged.filter(~is_segment_start)
        .select(*df.columns, "previous")
        .unionByName(segment_starts)
    )


def median_of_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the exact ``median`` and any ``extra_aggs`` per key from distinct values and their ``count``."""
    group_window = Window.partitionBy(*keys)
    cumulative_counts = counts.withColumns(
        {
            "up_to": F.sum("count").over(group_window.orderBy(value_col)),
            "total": F.sum("count").over(group_window),
        }
    )
    lower = F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col(value_col)))
    upper = F.min(F.when(F.col("up_to") * 2 > F.col("total"), F.col(value_col)))
    return cumulative_counts.groupBy(*keys).agg(
        ((lower + upper) / 2).alias("median"), *extra_aggs
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = 50_000
) -> DataFrame:
    """Compute the exact ``median`` for groups of any size. ``df`` is read twice.

    A quantile sketch first gives bounds guaranteed to contain the median. Replacing values outside them with
    -inf or +inf preserves the median and leaves only the few distinct values within the bounds to sort.
    """
    margin = 4 / accuracy
    bounds = df.groupBy(*keys).agg(
        F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bounds"
        )
    )
    value = F.col(value_col)
    low = F.col("bounds")[0]
    high = F.col("bounds")[1]
    collapsed_value = (
        F.when(value < low, -math.inf)
        .when(value > high, math.inf)
        .otherwise(value)
        .alias(value_col)
    )
    counts = salted_join(df.groupBy(*keys, value_col).count(), bounds, keys, value_col)
    return median_of_counts(
        counts.groupBy(*keys, collapsed_value).agg(F.sum("count").alias("count")),
        keys,
        value_col,
    )
