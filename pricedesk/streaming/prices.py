"""Streaming jobs that derive latest prices and price alerts from price book entries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricedesk.functions.calendars import month_start
from pricedesk.functions.numbers import is_valid_price
from pricedesk.operators.book import BOOK_KEY, current_entries
from pricedesk.operators.latest import ENTRY_ORDER, get_latest_records
from pricedesk.operators.skew import with_previous_row
from pricedesk.sinks.snapshots import PartitionSpec
from pricedesk.sources.tables import read_stream
from pricedesk.streaming.job import StreamJob
from pricedesk.workspace import Store, scratch_tables

SERIES_KEY = ["feed_id", "ordinal"]

# An alert is raised when a price changes by more than 1 / ALERT_PARTS of the previous price.
ALERT_PARTS = 10


def stream_latest_prices(
    spark: SparkSession, inbox_dir: str, out_dir: str
) -> DataFrame:
    """Maintain the latest valid price per feed and marker, accounting for corrections and withdrawals."""
    return LatestPrices(spark, out_dir).drain(
        read_stream(spark, inbox_dir, "price_history")
    )


def stream_price_alerts(spark: SparkSession, inbox_dir: str, out_dir: str) -> DataFrame:
    """Raise an alert for each price that differs by more than 10% from the previously recorded price."""
    return PriceAlerts(spark, out_dir).drain(
        read_stream(spark, inbox_dir, "price_history")
    )


class LatestPrices(StreamJob):
    """Maintain the latest valid price per series in the ``board`` table.

    The current entry for every date is also stored, since a withdrawal can make any earlier date the latest.

    Each batch updates the board from the date partitions it affects. Other partitions are read only for series
    whose latest price was withdrawn, using an exponentially growing lookback until each has a price again.
    """

    name = "price_board"
    _SCHEMA = "feed_id bigint, ordinal bigint, run_date date, entry_id bigint, price double, recorded_at timestamp_ntz"
    _LOOK_BACK = 16

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.book = self.table(
            "standing_entries", self._SCHEMA, PartitionSpec("run_date", "run_date")
        )
        self.board = self.table(
            "board", self._SCHEMA, PartitionSpec("month", "run_date", monthly=True)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = self.book.upsert(
            batch_df.select(*self.book.schema.names), BOOK_KEY, current_entries
        )
        previous_df = self.board.read()
        latest_df = self._newest(
            previous_df.filter(~self.book.folders.holds(affected_dates)),
            self.book.read(affected_dates),
        )

        unread_dates = sorted(self.book.dates - affected_dates, reverse=True)
        lookback = self._LOOK_BACK
        with scratch_tables(self.spark) as store:
            while unread_dates:
                latest_df = store(latest_df)
                unresolved_df = self._set_back(previous_df, latest_df, unread_dates[0])
                if unresolved_df.isEmpty():
                    break
                latest_df = self._newest(
                    latest_df,
                    self.book.read(unread_dates[:lookback]).join(
                        unresolved_df, SERIES_KEY, "left_semi"
                    ),
                )
                unread_dates, lookback = (
                    unread_dates[lookback:],
                    lookback * self._LOOK_BACK,
                )
            self.board.replace(self.board.dates, latest_df)

    def result(self) -> DataFrame:
        return self.board.read().drop("recorded_at")

    @staticmethod
    def _newest(latest_df: DataFrame, entries: DataFrame) -> DataFrame:
        return get_latest_records(
            latest_df.unionByName(entries.filter(is_valid_price(F.col("price")))),
            SERIES_KEY,
            ["run_date"],
        )

    @staticmethod
    def _set_back(
        previous_df: DataFrame, latest_df: DataFrame, max_unread_date: date
    ) -> DataFrame:
        """Return series whose latest price was withdrawn and whose fallback price may be in an unread partition."""
        upper_bounds_df = previous_df.select(
            *SERIES_KEY, F.least("run_date", F.lit(max_unread_date)).alias("at_best")
        )
        return upper_bounds_df.join(latest_df, SERIES_KEY, "left").filter(
            "run_date is null or run_date < at_best"
        )


class PriceAlerts(StreamJob):
    """Maintain price alerts from entries partitioned by day, with a ``calendar`` index of each series' days.

    A new entry can affect only its own alert and that of the next entry. The index locates the partitions holding
    the adjacent entries, so only those are read and only the new entry's partition is rewritten. Entries are committed
    last, so a batch retried before that commit still treats them as new and repeats the earlier, idempotent steps.
    """

    name = "price_alerts"
    _ENTRY = "feed_id bigint, ordinal bigint, day date, recorded_at timestamp_ntz, entry_id bigint, price double"
    _ALERT = f"{_ENTRY}, previous_entry_id bigint, previous_price double"
    _CALENDAR = "feed_id bigint, ordinal bigint, month date, days array<date>"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.entries = self.table("entries", self._ENTRY, PartitionSpec("day", "day"))
        self.alerts = self.table(
            "alerts", self._ALERT, PartitionSpec("month", "day", monthly=True)
        )
        self.calendar = self.table(
            "series_days", self._CALENDAR, PartitionSpec("month", "month")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(is_valid_price(F.col("price"))).withColumn(
            "day", F.col("recorded_at").cast("date")
        )
        deduplicated_df = valid_df.select(*self.entries.schema.names).distinct()
        with scratch_tables(self.spark) as store:
            new_df = store(
                deduplicated_df.join(
                    self.entries.read(self.entries.dates_of(valid_df)),
                    "entry_id",
                    "left_anti",
                )
            )
            days = self.entries.dates_of(new_df)
            if not days:
                return
            index_updates_df = new_df.select(
                *SERIES_KEY,
                month_start(F.col("day")).alias("month"),
                F.array("day").alias("days"),
            )
            self.calendar.upsert(
                index_updates_df, [*SERIES_KEY, "month"], self._merge_days
            )

            affected_df = self._with_predecessors(
                new_df, store(self._days_around(new_df)), store
            )
            previous_columns = {
                f"previous_{name}": F.col("previous")[name]
                for name in ("entry_id", "price")
            }
            exceeds_threshold = ALERT_PARTS * F.abs(
                F.col("price") - F.col("previous.price")
            ) > F.col("previous.price")
            self.alerts.swap(
                affected_df,
                ["entry_id"],
                affected_df.filter(exceeds_threshold).withColumns(previous_columns),
            )
            self.entries.replace(days, self.entries.read(days).unionByName(new_df))

    def result(self) -> DataFrame:
        return self.alerts.read().select(
            "entry_id", *SERIES_KEY, "price", "previous_entry_id", "previous_price"
        )

    def _days_around(self, new_df: DataFrame) -> DataFrame:
        """Return, per series, the days with new entries and the nearest earlier and later days that have an entry."""
        series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
        series_days_df = (
            self.calendar.read()
            .join(new_df.select(*SERIES_KEY).distinct(), SERIES_KEY)
            .withColumn("day", F.explode("days"))
        )
        adjacent_days_df = series_days_df.withColumn(
            "days",
            F.array(
                F.lag("day").over(series_window),
                "day",
                F.lead("day").over(series_window),
            ),
        )
        affected_df = adjacent_days_df.join(
            new_df.select(*SERIES_KEY, "day").distinct(), [*SERIES_KEY, "day"]
        )
        return (
            affected_df.select(*SERIES_KEY, F.explode("days").alias("day"))
            .dropna()
            .distinct()
        )

    def _with_predecessors(
        self, new_df: DataFrame, days: DataFrame, store: Store
    ) -> DataFrame:
        """Return the new entries and their successors, each with the ``previous`` entry in its series."""
        existing_df = self.entries.read(self.entries.dates_of(days)).join(
            days, [*SERIES_KEY, "day"], "left_semi"
        )
        entries_df = new_df.withColumn("is_new", F.lit(True)).unionByName(
            existing_df, allowMissingColumns=True
        )
        lagged_df = with_previous_row(
            entries_df, SERIES_KEY, ENTRY_ORDER, ["entry_id", "price", "is_new"], store
        )
        return lagged_df.filter("is_new or previous.is_new")

    @staticmethod
    def _merge_days(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn("day", F.explode("days"))
        return exploded_df.groupBy(*SERIES_KEY, "month").agg(
            F.collect_set("day").alias("days")
        )
