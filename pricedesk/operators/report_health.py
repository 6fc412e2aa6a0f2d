"""Extraction quality metrics and diagnostics for failed extractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions.calendars import friday_on_or_before, month_start
from pricedesk.functions.columns import is_distinct_from, first_matching_case, let
from pricedesk.functions.dates import seconds_interval
from pricedesk.functions.quotes import first_price_match
from pricedesk.functions.text import SPACE
from pricedesk.operators.discovery import deduplicate_runs, follow_links
from pricedesk.operators.latest import CAPTURE_ORDER, RUN_ORDER
from pricedesk.operators.pages import REPORT, filter_by_role, with_text
from pricedesk.operators.skew import prepare_for_skew_join
from pricedesk.operators.summary import STATUSES
from pricedesk.rules import DEFAULT_RULES, FRIDAY, MONDAY, Rules


def summarize_extraction_health(summary: DataFrame) -> DataFrame:
    """Count statuses per cadence, month and feed (level 3), and roll them up to the grand total (level 0)."""
    dimensions = ("cadence", "month", "feed_id")
    counts = (
        summary.withColumn("month", month_start(F.col("run_date")))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            F.count("*").alias("n_rows"),
            F.count_distinct("run_id").alias("n_runs"),
            *(
                F.count_if(F.col("status") == status).alias(f"n_{status}")
                for status in STATUSES
            ),
        )
    )
    return counts.select(
        "level",
        *counts.drop("level").columns,
        (F.col("n_ok") / F.col("n_rows")).alias("ok_share"),
    )


def sample_for_manual_review(summary: DataFrame, per_group: int = 5) -> DataFrame:
    """Sample summary lines, stratified by month, marker and status. Hash ordering makes the sample deterministic."""
    sample_hash = F.sha2(F.concat_ws(":", "run_id", "ordinal"), 256)
    lines = summary.select(
        "run_id",
        "ordinal",
        month_start(F.col("run_date")).alias("month"),
        "status",
        "value",
        "url",
    )
    # Spark applies the rank limit in every task before the shuffle.
    sample_rank = F.row_number().over(
        Window.partitionBy("month", "ordinal", "status").orderBy(sample_hash)
    )
    return (
        lines.withColumn("drawn", sample_rank)
        .filter(F.col("drawn") <= per_group)
        .drop("drawn")
    )


def find_weekly_price_revisions(weekly: DataFrame) -> DataFrame:
    """Compare each Friday's weekly price with the next Monday's, which should match it."""

    def latest_reading_on(weekday: int) -> Column:
        reading = F.struct(*RUN_ORDER, "value", "actual_date", "url")
        return F.max(F.when(F.weekday("run_date") == weekday, reading))

    weeks = weekly.groupBy(
        "feed_id", friday_on_or_before(F.col("run_date")).alias("friday")
    )
    pairs = weeks.agg(
        latest_reading_on(FRIDAY).alias("before"),
        latest_reading_on(MONDAY).alias("after"),
    ).dropna()
    before, after = F.col("before"), F.col("after")
    outcome = (
        F.when(before.value.isNull() | after.value.isNull(), "incomplete")
        .when(is_distinct_from(before.actual_date, after.actual_date), "other_week")
        .when(before.value != after.value, "revised")
        .otherwise("confirmed")
    )
    return pairs.select(
        "feed_id",
        "friday",
        before.value.alias("friday_value"),
        after.value.alias("monday_value"),
        (after.value - before.value).alias("change"),
        (before.url != after.url).alias("link_changed"),
        outcome.alias("outcome"),
    )


def wording_changes(
    monthly_links: DataFrame, pages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count candidate price phrases: the words before dollar amounts in monthly notices with no price match."""
    text = F.col("text")
    has_unmatched_amount = text.contains("$") & first_price_match(text, rules).isNull()
    notices = with_text(filter_by_role(pages, REPORT)).select(
        "run_id",
        "url",
        *CAPTURE_ORDER,
        F.when(has_unmatched_amount, phrases_before_amounts(text)).alias("phrases"),
    )
    mentions = follow_links(monthly_links, notices).withColumn(
        "phrase", F.explode("phrases")
    )
    return mentions.groupBy("phrase").agg(
        F.count("*").alias("n_mentions"),
        F.count_distinct("run_id").alias("n_runs"),
        F.count_distinct("feed_id").alias("n_feeds"),
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
    )


def phrases_before_amounts(text: Column, n_words: int = 3) -> Column:
    """Return up to ``n_words`` lowercased words preceding each dollar amount in the text."""

    def extract_phrases(tokens: Column) -> Column:
        amount_positions = F.array_compact(
            F.transform(tokens, lambda token, pos: F.when(token == "$", pos))
        )
        word_offsets = F.transform(
            amount_positions, lambda pos, amounts_before: pos - amounts_before
        )
        return let(
            F.array_remove(tokens, "$"),
            lambda words: F.transform(
                word_offsets, lambda n: phrase_ending_at(words, n)
            ),
        )

    def phrase_ending_at(words: Column, end: Column) -> Column:
        length = F.least(end, F.lit(n_words))
        return F.lower(F.array_join(F.slice(words, end - length + 1, length), " "))

    return let(
        F.regexp_extract_all(text, F.lit(rf"[A-Za-z]+|\$(?={SPACE}*+[0-9])"), 0),
        extract_phrases,
    )


def flag_late_fetches(
    fetches: DataFrame, runs: DataFrame, grace_seconds: int
) -> DataFrame:
    """Return the fetches of known runs, flagged ``late`` if made after the launch time plus the grace period."""
    deadlines = deduplicate_runs(runs).select(
        "run_id",
        (F.col("launched_at") + seconds_interval(grace_seconds)).alias("deadline"),
    )
    with_deadlines = fetches.join(prepare_for_skew_join(deadlines), "run_id")
    return with_deadlines.withColumn(
        "late", F.col("fetched_at") > F.col("deadline")
    ).drop("deadline")


def find_changed_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the lines whose value, actual date or status differs between two summaries of the same runs."""
    keys = ["run_id", "feed_id", "run_date", "ordinal"]
    compare_cols = ("value", "actual_date", "status")
    joined = old.select(*keys, F.struct(*compare_cols).alias("old")).join(
        new.select(*keys, F.struct(*compare_cols).alias("new")), keys
    )
    return joined.filter(F.col("old") != F.col("new")).select(
        *keys,
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in compare_cols
            for side in ("old", "new")
        ),
    )


def compare_rule_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the lines whose URL, value or status differs between two summaries, with the ``effect`` on their price.

    A line that is due in only one summary has nulls on the other side.
    """
    keys = ["run_id", "ordinal", "feed_id", "run_date"]
    compare_cols = ("url", "value", "status")
    joined = old.select(*keys, F.struct(*compare_cols).alias("old")).join(
        new.select(*keys, F.struct(*compare_cols).alias("new")), keys, "full"
    )
    before = F.col("old.value")
    after = F.col("new.value")
    effect = first_matching_case(
        same_value=before.eqNullSafe(after),
        gained=before.isNull(),
        lost=after.isNull(),
        changed=F.lit(True),
    )
    diff_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in compare_cols
        for side in ("old", "new")
    )
    return joined.filter(is_distinct_from(F.col("old"), F.col("new"))).select(
        *keys, *diff_cols, effect.alias("effect")
    )
