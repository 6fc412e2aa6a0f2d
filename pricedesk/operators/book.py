"""Operators for the price book, a change log in which the latest entry per feed, day and marker is current.

Deduplicating the log leaves each feed one row per day and marker, regardless of reruns. Windows over a feed's
series run after deduplication, so their size is bounded by the number of days rather than the feed's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricedesk.functions.calendars import (
    is_business_day,
    month_start,
    next_month_start,
    week_start,
)
from pricedesk.functions.columns import is_distinct_from
from pricedesk.functions.dates import parse_date_key
from pricedesk.functions.numbers import finite_or_null, is_valid_price
from pricedesk.functions.text import strip
from pricedesk.operators.latest import ENTRY_ORDER, get_latest_records
from pricedesk.operators.skew import with_range_segments
from pricedesk.workspace import materialize

BOOK_KEY = ("feed_id", "run_date", "ordinal")
BOOK_VALUES = ("price", "reference_date", "actual_date")

# Marker ordinals: the current and next two delivery months, the weekly spot and the monthly contract.
DAILY_ORDINALS = (0, 1, 2)
FRONT_MONTH, WEEKLY_SPOT, CONTRACT = 0, 3, 4

WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri")


def series_window() -> WindowSpec:
    """Return a window partitioned by feed and marker, ordered by ascending run date."""
    return Window.partitionBy("feed_id", "ordinal").orderBy("run_date")


def current_entries(history: DataFrame) -> DataFrame:
    """Return the latest entry for each feed, day and marker, whether or not its price is valid."""
    return get_latest_records(history, BOOK_KEY, ENTRY_ORDER)


def valid_prices(history: DataFrame) -> DataFrame:
    """Return current entries with a finite, positive price. A withdrawn price does not fall back to an older one."""
    return current_entries(history).filter(is_valid_price(F.col("price")))


def with_marker_names(df: DataFrame, markers: DataFrame) -> DataFrame:
    """Add ``marker`` and ``quote_no``, which are null for an unknown ordinal."""
    return df.join(markers.select("ordinal", "marker", "quote_no"), "ordinal", "left")


def merge_prices(book: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the book and add each row's ``action``. A null price never overwrites an existing row."""
    existing = book.select(*BOOK_KEY, F.struct(*BOOK_VALUES).alias("old"))
    incoming = updates.select(*BOOK_KEY, F.struct(*BOOK_VALUES).alias("new"))
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new.price").isNotNull(), "updated")
        .otherwise("kept")
    )
    return (
        existing.join(incoming, list(BOOK_KEY), "full")
        .withColumns(
            {
                "action": action,
                "merged": F.when(action == "kept", F.col("old")).otherwise(
                    F.col("new")
                ),
            }
        )
        .select(*BOOK_KEY, "merged.*", "action")
    )


def price_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per feed, day, marker and validity interval.

    This runs on the raw log, where the number of entries per key is unbounded. Entries are compared within
    task-sized segments, and one summary row per segment carries change detection and numbering across boundaries.
    """
    entries = history.select(*BOOK_KEY, *ENTRY_ORDER, "price").distinct()
    segment_key = [*BOOK_KEY, "stretch"]
    window = Window.partitionBy(*segment_key).orderBy(*ENTRY_ORDER)
    is_first = F.row_number().over(window) == 1
    flags = {
        "leads": is_first,
        "changes": ~is_first
        & is_distinct_from(F.col("price"), F.lag("price").over(window)),
    }
    flagged = materialize(
        with_range_segments(entries, BOOK_KEY, ENTRY_ORDER).withColumns(flags)
    )
    version_starts = flagged.join(_summarize_segments(flagged), segment_key).filter(
        "changes or (leads and lead_opens)"
    )
    return version_starts.select(
        *BOOK_KEY,
        (F.col("versions_before") + F.row_number().over(window))
        .cast("int")
        .alias("version"),
        "entry_id",
        "price",
        F.col("recorded_at").alias("valid_from"),
        F.coalesce(F.lead("recorded_at").over(window), "next_opening").alias(
            "valid_to"
        ),
    )


def _summarize_segments(entries: DataFrame) -> DataFrame:
    """Per segment, return whether its first entry starts a version, the prior version count and the next start time."""
    segments = entries.groupBy(*BOOK_KEY, "stretch").agg(
        F.min_by("price", F.struct(*ENTRY_ORDER)).alias("first_price"),
        F.max_by("price", F.struct(*ENTRY_ORDER)).alias("last_price"),
        F.min("recorded_at").alias("first_at"),
        F.min(F.when(F.col("changes"), F.col("recorded_at"))).alias("first_change_at"),
        F.count_if("changes").alias("n_changes"),
    )
    window = Window.partitionBy(*BOOK_KEY).orderBy("stretch")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = (
        Window.partitionBy(*BOOK_KEY)
        .orderBy(F.desc("stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_version = F.col("lead_opens")
    return segments.withColumn(
        "lead_opens",
        (F.row_number().over(window) == 1)
        | is_distinct_from(F.col("first_price"), F.lag("last_price").over(window)),
    ).select(
        *BOOK_KEY,
        "stretch",
        starts_version,
        F.coalesce(
            F.sum(F.col("n_changes") + starts_version.cast("int")).over(preceding),
            F.lit(0),
        ).alias("versions_before"),
        F.min(
            F.when(starts_version, F.col("first_at")).otherwise(
                F.col("first_change_at")
            )
        )
        .over(following)
        .alias("next_opening"),
    )


def month_close_restatements(history: DataFrame) -> DataFrame:
    """Compare each monthly average as of month close with the average after all corrections."""
    price = F.when(is_valid_price(F.col("price")), F.col("price"))
    sort_key = F.struct(*ENTRY_ORDER)
    known_at_close = F.col("recorded_at").cast("date") < next_month_start(
        F.col("run_date")
    )
    daily_prices = history.groupBy(*BOOK_KEY).agg(
        F.max_by(price, F.when(known_at_close, sort_key)).alias("closing"),
        F.max_by(price, sort_key).alias("final"),
    )
    return daily_prices.groupBy(
        "feed_id", month_start(F.col("run_date")).alias("month"), "ordinal"
    ).agg(
        F.count("closing").cast("int").alias("closing_days"),
        F.count("final").cast("int").alias("final_days"),
        F.avg("closing").alias("closing_mean"),
        F.avg("final").alias("final_mean"),
        F.count_if(is_distinct_from(F.col("closing"), F.col("final")))
        .cast("int")
        .alias("changed_days"),
    )


def stale_prices(prices: DataFrame) -> DataFrame:
    """Compute the age of each price's source and flag sources already used for an earlier period."""
    with_dates = prices.withColumns(
        {
            name: parse_date_key(strip(F.col(f"{name}_date")))
            for name in ("reference", "actual")
        }
    )
    period = F.when(
        F.col("ordinal").isin(WEEKLY_SPOT, CONTRACT), F.col("reference")
    ).otherwise(F.col("run_date"))
    first_period = F.min(period).over(
        Window.partitionBy("feed_id", "ordinal", "actual")
    )
    return with_dates.select(
        *BOOK_KEY,
        F.datediff("run_date", "actual").alias("age_days"),
        F.datediff("reference", "actual").alias("lag_days"),
        F.when(F.col("actual").isNotNull(), period > first_period).alias("stale"),
    )


def price_outages(entries: DataFrame) -> DataFrame:
    """Find spans of consecutive reports without a price in each series of ``current_entries`` output."""
    # Gaps and islands: the running count of prices is constant during an outage, so it serves as the group key.
    daily_prices = entries.withColumn(
        "price", finite_or_null(F.col("price"))
    ).withColumns(
        {
            "prices_so_far": F.count("price").over(series_window()),
            "price_before": F.lag("price").over(series_window()),
            "next_date": F.lead("run_date").over(series_window()),
        }
    )
    return (
        daily_prices.filter(F.col("price").isNull())
        .groupBy("feed_id", "ordinal", "prices_so_far")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.count("*").cast("int").alias("n_reports"),
            F.max_by("next_date", "run_date").alias("recovered_on"),
            F.min_by("price_before", "run_date").alias("price_before"),
        )
        .drop("prices_so_far")
    )


def pivot_prices_by_weekday(entries: DataFrame, markers: DataFrame) -> DataFrame:
    """Pivot ``current_entries`` output to one row per feed, week and marker, with a price column per weekday."""
    run_date = F.col("run_date")
    price = finite_or_null(F.col("price"))
    pivoted = (
        entries.filter(is_business_day(run_date))
        .groupBy("feed_id", week_start(run_date).alias("week_start"), "ordinal")
        .agg(
            *(
                F.max(F.when(F.weekday(run_date) == index, price)).alias(name)
                for index, name in enumerate(WEEKDAY_NAMES)
            )
        )
    )
    with_markers = with_marker_names(pivoted, markers)
    return with_markers.select(
        "feed_id", "week_start", "ordinal", "marker", "quote_no", *WEEKDAY_NAMES
    )
