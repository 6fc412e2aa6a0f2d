"""Validate and deduplicate incoming page captures."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.functions.text import SPACE
from pricedesk.operators.latest import CAPTURE_ORDER
from pricedesk.operators.pages import HTTP_OK, LISTING, REPORT, SEARCH
from pricedesk.operators.skew import prepare_for_skew_join

ACCEPTED = "ok"
PAGE_KEY = ["run_id", "url"]


def judge_captures(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Deduplicate captures, adding a ``copies`` count and a ``verdict``: the first validation error, or 'ok'.

    Captures are checked against their runs using only key columns, so the HTML is shuffled just once.
    """
    value_cols = pages.drop("capture_id").columns
    captures = pages.groupBy("capture_id").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in value_cols)
    )
    html = F.col("html")
    capture_error = (
        F.when(~F.col("role").isin(LISTING, SEARCH, REPORT), "bad_role")
        .when(~F.col("url").rlike(r"(?i)\Ahttps?://"), "bad_url")
        .when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != HTTP_OK, "http_error")
        .when(html.isNull() | html.rlike(rf"\A{SPACE}*+\z"), "blank")
        .when(~html.contains("</html>") & ~html.rlike("(?i)</html>"), "cut_short")
    )
    joined = captures.join(_find_run_mismatches(pages, runs), "capture_id", "left")
    return joined.withColumn(
        "verdict", F.coalesce("run_fault", capture_error, F.lit(ACCEPTED))
    ).drop("run_fault")


def _find_run_mismatches(pages: DataFrame, runs: DataFrame) -> DataFrame:
    logged_runs = runs.select(
        "run_id", F.struct("feed_id", "run_date").alias("logged")
    ).distinct()
    run_error = F.when(F.col("logged").isNull(), "unknown_run").when(
        F.col("logged") != F.struct("feed_id", "run_date"), "run_mismatch"
    )
    joined = pages.join(prepare_for_skew_join(logged_runs), "run_id", "left").select(
        "capture_id", run_error.alias("run_fault")
    )
    return joined.dropna().distinct()


def keep_latest_captures(captures: DataFrame) -> DataFrame:
    """Return the latest capture per run and URL, with the earliest ``first_fetched_at`` in the group.

    Safe to apply incrementally: merging a previous result with new captures is equivalent to a full recompute.
    """
    sort_key = F.struct(*CAPTURE_ORDER)
    value_cols = captures.drop(*PAGE_KEY, "first_fetched_at").columns
    return captures.groupBy(*PAGE_KEY).agg(
        F.min("first_fetched_at").alias("first_fetched_at"),
        *(F.max_by(name, sort_key).alias(name) for name in value_cols),
    )


def compare_captures(captures: DataFrame, stored: DataFrame) -> DataFrame:
    """Determine how ``keep_latest_captures`` would update each page in ``captures``, without reading any HTML.

    Returns the page key, whether the stored row ``changes``, and the first fetch time before
    (``old_first_fetched_at``, null for a new page) and after the update.
    """
    compare_cols = [*CAPTURE_ORDER, "first_fetched_at"]
    existing = F.col("old")
    first_fetched_at = F.col("first_fetched_at")
    is_newer = F.struct(*CAPTURE_ORDER) > existing.dropFields("first_fetched_at")
    return (
        keep_latest_captures(captures.select(*PAGE_KEY, *compare_cols))
        .join(
            stored.select(*PAGE_KEY, F.struct(*compare_cols).alias("old")),
            PAGE_KEY,
            "left",
        )
        .select(
            *PAGE_KEY,
            (
                existing.isNull()
                | is_newer
                | (first_fetched_at < existing.first_fetched_at)
            ).alias("changes"),
            existing.first_fetched_at.alias("old_first_fetched_at"),
            F.least(first_fetched_at, existing.first_fetched_at).alias(
                "first_fetched_at"
            ),
        )
    )


def split_by_time_range(df: DataFrame, time_col: str, n_splits: int) -> list[DataFrame]:
    """Split a DataFrame into ``n_splits`` equal-width ranges of a timestamp column, in chronological order."""
    min_ts, max_ts = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_ts is None:
        return []
    step = (max_ts - min_ts) / n_splits + timedelta(seconds=1)
    boundaries = [
        F.lit(str(min_ts + step * index)).cast("timestamp_ntz")
        for index in range(n_splits + 1)
    ]
    return [
        df.filter((F.col(time_col) >= start) & (F.col(time_col) < end))
        for start, end in pairwise(boundaries)
    ]
