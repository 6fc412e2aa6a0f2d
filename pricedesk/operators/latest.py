"""Deduplicate logs that contain retries, reruns and duplicate rows, keeping the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ordering columns for each log. The id breaks ties between equal timestamps.
RUN_ORDER = ("launched_at", "run_id")
CAPTURE_ORDER = ("fetched_at", "capture_id")
DOWNLOAD_ORDER = ("fetched_at", "download_id")
ENTRY_ORDER = ("recorded_at", "entry_id")
CHECK_ORDER = ("seen_at", "check_id")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Tied rows must be exact duplicates.

    Spark pushes the rank filter down as a per-task limit before the shuffle, so the window receives
    at most one row per key from each task, even for heavily skewed keys.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.select("*", F.row_number().over(window).alias("recency"))
        .filter("recency = 1")
        .drop("recency")
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently launched run for each feed and day."""
    return get_latest_records(
        runs.select("feed_id", "run_date", *RUN_ORDER),
        ("feed_id", "run_date"),
        RUN_ORDER,
    )
