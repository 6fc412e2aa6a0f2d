"""Jobs that build the report schedule and detect missed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators import schedule
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sources.tables import read_table


def run_calendar(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reports due for each run and their reference dates."""
    return schedule.run_calendar(read_table(spark, data_dir, "runs"), rules)


def rank_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business calendar for months that have runs, with each day's rank and run count."""
    return schedule.rank_business_days(read_table(spark, data_dir, "runs"))


def missed_runs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the weekdays on which a feed had no run, and the reports due on those days."""
    return schedule.missed_runs(read_table(spark, data_dir, "runs"), rules)
