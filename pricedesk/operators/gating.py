"""Validate runs, separating those that failed outright from those whose report can be published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.functions.columns import first_matching_case
from pricedesk.operators.discovery import (
    DAILY,
    MONTHLY,
    RUN_COLUMNS,
    WEEKLY,
    discover_reports,
    follow_links,
)
from pricedesk.operators.latest import CAPTURE_ORDER, RUN_ORDER
from pricedesk.operators.pages import REPORT, filter_by_role
from pricedesk.operators.readings import parse_index_pages
from pricedesk.operators.skew import prepare_for_skew_join
from pricedesk.rules import DEFAULT_RULES, Rules

PASSED = "passed"


def validate_runs(
    runs: DataFrame, feeds: DataFrame, pages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each run's ``verdict``. Passing requires all three links, due or not, and a response for the daily one."""
    links = discover_reports(runs, feeds, parse_index_pages(pages, rules))
    with_captures = follow_links(
        links,
        filter_by_role(pages, REPORT).select("run_id", "url", *CAPTURE_ORDER, "status"),
    )
    cadence = F.col("cadence")
    no_link = F.col("url").isNull()
    failure_reason = first_matching_case(
        **{
            f"no_{name}_link": F.bool_or((cadence == name) & no_link)
            for name in (DAILY, MONTHLY, WEEKLY)
        },
        no_daily_answer=F.bool_or((cadence == DAILY) & F.col("status").isNull()),
    )
    return with_captures.groupBy(*RUN_COLUMNS).agg(
        F.coalesce(failure_reason, F.lit(PASSED)).alias("verdict")
    )


def flag_runs(validated_runs: DataFrame) -> DataFrame:
    """Per feed and day, flag the latest passing run as ``released``, or the latest for ``relaunch`` if none passed."""
    sort_key = F.struct(*RUN_ORDER)
    group_keys = ["feed_id", "run_date"]
    passed_sort_key = F.when(F.col("verdict") == PASSED, sort_key)
    latest_runs = validated_runs.groupBy(group_keys).agg(
        F.max(sort_key).alias("last"), F.max(passed_sort_key).alias("last_passed")
    )
    return validated_runs.join(prepare_for_skew_join(latest_runs), group_keys).select(
        *RUN_COLUMNS,
        "verdict",
        sort_key.eqNullSafe(F.col("last_passed")).alias("released"),
        (F.col("last_passed").isNull() & (sort_key == F.col("last"))).alias("relaunch"),
    )
