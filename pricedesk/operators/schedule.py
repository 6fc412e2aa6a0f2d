"""Run schedule analysis based on the business calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions import calendars
from pricedesk.functions.dates import format_date_key
from pricedesk.rules import DEFAULT_RULES, Rules


def run_calendar(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Determine which reports are due for each run, and their reference dates."""
    day = F.col("run_date")
    distinct_runs = runs.select("run_id", "run_date").distinct()
    return distinct_runs.withColumns(
        {
            "date_key": format_date_key(day),
            "month_start": calendars.month_start(day),
            "month_end": F.last_day(day),
            "weekly_due": calendars.is_weekly_due(day, rules),
            "weekly_reference": calendars.weekly_reference_date(day, rules),
            "monthly_due": calendars.is_monthly_due(day, rules),
            "monthly_reference": calendars.monthly_reference_date(day, rules),
        }
    )


def rank_business_days(runs: DataFrame) -> DataFrame:
    """Rank business days from the start and end of each month that has runs, and add daily run and feed counts."""
    daily_counts = runs.groupBy(F.col("run_date").alias("business_day")).agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("feed_id").alias("n_feeds"),
    )
    month, day = F.col("month"), F.col("business_day")
    months = runs.select(
        calendars.month_start(F.col("run_date")).alias("month")
    ).distinct()
    days = months.select(
        F.explode(calendars.business_days(month, F.last_day(month))).alias(
            "business_day"
        ),
        month,
    )
    ranked = days.withColumns(
        {
            "from_start": calendars.business_day_of_month(day),
            "from_end": calendars.business_day_from_month_end(day),
        }
    )
    return ranked.join(daily_counts, "business_day", "left").fillna(
        0, ["n_runs", "n_feeds"]
    )


def missed_runs(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the business days with no run between each feed's first and last run."""
    days = runs.select("feed_id", F.col("run_date").alias("last_run_date")).distinct()
    gaps = days.withColumn(
        "next",
        F.lead("last_run_date").over(
            Window.partitionBy("feed_id").orderBy("last_run_date")
        ),
    )
    gap_days = calendars.business_days(
        F.date_add("last_run_date", 1), F.date_sub("next", 1)
    )
    missed_date = F.col("missed_date")
    return gaps.withColumn("missed_date", F.explode(gap_days)).select(
        "feed_id",
        missed_date,
        calendars.is_weekly_due(missed_date, rules).alias("weekly_due"),
        calendars.is_monthly_due(missed_date, rules).alias("monthly_due"),
        "last_run_date",
    )
