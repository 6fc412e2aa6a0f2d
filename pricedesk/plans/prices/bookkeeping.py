"""Jobs that merge, export, version and audit price book entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators import book, presentation
from pricedesk.operators.latest import get_latest_runs
from pricedesk.operators.summary import price_summary
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sinks.price_book import PriceBook
from pricedesk.sinks.price_csv import read_price_csv, write_price_csv
from pricedesk.sinks.readings import reader
from pricedesk.sinks.tables import write_table
from pricedesk.sources.archive import read_archive
from pricedesk.sources.tables import read_table
from pricedesk.workspace import new_scratch_path, scratch_tables


def merge_price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    readings_dir: str | None = None,
) -> DataFrame:
    """Upsert newly extracted prices into the price book without erasing known prices.

    If the book does not exist yet, it is initialized from the current entries of the manually maintained history.
    """
    price_book = PriceBook(spark, out_dir or new_scratch_path(spark, "book"))
    if not price_book.exists:
        price_book.start(
            book.current_entries(read_table(spark, data_dir, "price_history"))
        )
    runs = get_latest_runs(read_table(spark, data_dir, "runs"))
    archive = read_archive(spark, data_dir)
    lines = price_summary(runs, archive, rules, reader(readings_dir))
    with scratch_tables(spark) as materialize:
        price_book.merge(
            materialize(
                lines.withColumnRenamed("value", "price").select(
                    *book.BOOK_KEY, *book.BOOK_VALUES
                )
            )
        )
    return price_book.read()


def price_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the current price book as CSV for downstream systems, and read it back to show the export is lossless."""
    out_dir = out_dir or new_scratch_path(spark, "book")
    entries = book.current_entries(read_table(spark, data_dir, "price_history"))
    write_price_csv(
        book.with_marker_names(entries, read_table(spark, data_dir, "markers")), out_dir
    )
    return read_price_csv(spark, out_dir)


def price_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the price book's corrections as a version history with validity periods (SCD Type 2)."""
    versions = book.price_versions(read_table(spark, data_dir, "price_history"))
    return write_table(
        versions, f"{out_dir or new_scratch_path(spark, 'book')}/price_versions"
    )


def month_close_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly average as of month end with the same average after all corrections."""
    return book.month_close_restatements(read_table(spark, data_dir, "price_history"))


def coerce_report_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each entry to the report's types: a one-decimal price or N/A, and integer date keys."""
    entries = (
        read_table(spark, data_dir, "price_history")
        .select("entry_id", *book.BOOK_VALUES)
        .distinct()
    )
    return presentation.coerce_report_types(entries, ["entry_id"])


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each price's source and flag sources already used for an earlier period."""
    return book.stale_prices(
        book.valid_prices(read_table(spark, data_dir, "price_history"))
    )


def price_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a feed's consecutive reports had no price for a marker."""
    return book.price_outages(
        book.current_entries(read_table(spark, data_dir, "price_history"))
    )


def pivot_prices_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each week's reports to one row per marker and one price column per weekday."""
    entries = book.current_entries(read_table(spark, data_dir, "price_history"))
    return book.pivot_prices_by_weekday(entries, read_table(spark, data_dir, "markers"))
