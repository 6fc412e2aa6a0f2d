"""Storage for the price book, with one row per feed, day and marker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.operators.book import merge_prices
from pricedesk.sinks.snapshots import PartitionSpec, SnapshotTable

_SCHEMA = (
    "feed_id bigint, run_date date, ordinal bigint, price double, reference_date string, actual_date string, "
    "action string, written_by int"
)


class PriceBook:
    """The ``price_book`` table, partitioned by month."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._table = SnapshotTable(
            spark,
            f"{out_dir}/price_book",
            _SCHEMA,
            PartitionSpec("month", "run_date", monthly=True),
        )

    @property
    def exists(self) -> bool:
        """Whether the price book has been initialized."""
        return self._table.version > 0

    def start(self, entries: DataFrame) -> None:
        """Initialize a new price book with the given entries."""
        self._table.replace(
            (), self._stamped(entries.withColumn("action", F.lit("kept")))
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge materialized changes, rewriting only the affected monthly partitions."""
        months = self._table.dates_of(changes)
        self._table.replace(
            months, self._stamped(merge_prices(self._table.read(months), changes))
        )

    def read(self) -> DataFrame:
        """Return the price book, with the ``action`` that the latest merge applied to each row."""
        action = F.when(
            F.col("written_by") == self._table.version, F.col("action")
        ).otherwise("kept")
        return self._table.read().withColumn("action", action).drop("written_by")

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("written_by", F.lit(self._table.version + 1))
