"""Reprocessing jobs: archive backfills, late-arriving data and replays with alternative extraction rules."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricedesk.functions.calendars import month_start
from pricedesk.operators.discovery import deduplicate_runs
from pricedesk.operators.readings import ArchiveParser, ParsedArchive, read_everything
from pricedesk.operators.report_health import (
    find_changed_lines,
    compare_rule_results,
    flag_late_fetches,
)
from pricedesk.operators.summary import (
    OK,
    attach_markers,
    price_summary,
    stack_cadences,
)
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.sinks.readings import reader
from pricedesk.sinks.reports import SUMMARY_SCHEMA
from pricedesk.sinks.run_index import BUCKETS, with_run_index
from pricedesk.sinks.snapshots import BY_RUN_DATE, SnapshotTable
from pricedesk.sources.archive import Archive, read_archive
from pricedesk.sources.tables import read_table
from pricedesk.workspace import new_scratch_path, scratch_parts, scratch_tables

_CHANGES_SCHEMA = (
    "run_id bigint, feed_id bigint, run_date date, ordinal bigint, old_value double, new_value double, "
    "old_actual_date string, new_actual_date string, old_status string, new_status string"
)
# Stricter daily title match, looser heading match, contract instead of spot prices, and two newer notice phrases.
TRIAL_RULES = replace(
    DEFAULT_RULES,
    daily_title="Daily North America -",
    heading="Benzene (",
    price_kind="Contract",
    price_phrases=(*DEFAULT_RULES.price_phrases, "agreed level of", "final figure of"),
)


def resume_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = date.min,
    last: date = date.max,
    rules: Rules = DEFAULT_RULES,
    readings_dir: str | None = None,
    index_dir: str | None = None,
    index_buckets: int = BUCKETS,
) -> DataFrame:
    """Backfill run summaries from ``first`` to ``last`` in monthly batches, and aggregate them by feed and day.

    A single month is processed first so that a bad configuration fails fast. The job then resumes from its saved
    progress, just as it would after an interruption. The archive's keys are scanned once into a persisted index
    that determines which dates to read for each month. Jobs can share the index through ``index_dir``.
    """
    out_dir = out_dir or new_scratch_path(spark, "backfill")
    runs = read_table(spark, data_dir, "runs")
    parser = reader(readings_dir)
    archive = with_run_index(
        read_archive(spark, data_dir),
        index_dir or f"{out_dir}/run_index",
        index_buckets,
    )
    for max_months in (1, None):
        backfill_months(
            run_summaries(spark, out_dir),
            runs,
            archive,
            first,
            last,
            rules,
            max_months,
            parser,
        )
    summaries = (
        run_summaries(spark, out_dir)
        .read()
        .filter(F.col("run_date").between(str(first), str(last)))
    )
    return summaries.groupBy("feed_id", "run_date").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("status") == OK).alias("n_ok"),
        F.sum("value").alias("value_sum"),
    )


def run_summaries(spark: SparkSession, out_dir: str) -> SnapshotTable:
    """Return the snapshot table of summaries for all runs, including reruns."""
    return SnapshotTable(spark, f"{out_dir}/run_summaries", SUMMARY_SCHEMA, BY_RUN_DATE)


def backfill_months(
    table: SnapshotTable,
    runs: DataFrame,
    archive: Archive,
    first: date = date.min,
    last: date = date.max,
    rules: Rules = DEFAULT_RULES,
    max_months: int | None = None,
    parser: ArchiveParser = read_everything,
) -> list[str]:
    """Backfill the incomplete months in the range, earliest first, and return the date ranges processed.

    Each month's rows are committed atomically with metadata recording the run count per day. Partial writes from an
    interrupted attempt are never visible, and a month is reprocessed if its run counts differ from the metadata.
    Each month's runs are read several times, so the run log is partitioned by month once, up front.
    """
    run_date = F.col("run_date")
    agg_exprs = (
        F.count_distinct("run_id").alias("n_runs"),
        F.min("run_id").alias("low"),
        F.max("run_id").alias("high"),
    )
    daily_stats = (
        runs.filter(run_date.between(str(first), str(last)))
        .groupBy(run_date)
        .agg(*agg_exprs)
        .collect()
    )
    months = [
        list(days)
        for _, days in groupby(
            sorted(daily_stats), key=lambda row: row.run_date.replace(day=1)
        )
    ]
    incomplete = [
        month
        for month in months
        if any(table.notes.get(str(row.run_date)) != row.n_runs for row in month)
    ]
    if not (pending := incomplete[:max_months]):
        return []

    completed_ranges = []
    pending_runs = runs.filter(
        run_date.isin([row.run_date for month in pending for row in month])
    )
    with scratch_parts(pending_runs, month_start(run_date)) as read_partition:
        for month in pending:
            days = [row.run_date for row in month]
            month_runs = read_partition(days[0].replace(day=1))
            lines = price_summary(
                month_runs,
                archive.of_runs(month_runs, _get_run_id_range(month)),
                rules,
                parser,
            )
            table.replace(days, lines, {str(row.run_date): row.n_runs for row in month})
            completed_ranges.append(f"{days[0]}/{days[-1]}")
    return completed_ranges


def _get_run_id_range(days: list[Row]) -> tuple[int, int] | None:
    """Return the minimum and maximum run ID across the daily aggregates, or None if no run has an ID."""
    bounds = [bound for day in days if day.n_runs for bound in (day.low, day.high)]
    return (min(bounds), max(bounds)) if bounds else None


def reprocess_late_captures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grace_seconds: int = 3600,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reprocess runs with late-arriving pages or workbooks, and return the report lines that changed.

    Runs missing from the table are first written as of the end of their grace period. The changes are written next,
    and the rows of runs with late fetches are replaced last, so rerunning the job returns the same result. Late
    runs are identified from timestamps, and stored runs with no late fetches are not parsed.
    """
    out_dir = out_dir or new_scratch_path(spark, "late-captures")
    summary_table = run_summaries(spark, out_dir)
    changes_table = SnapshotTable(
        spark, f"{out_dir}/changed_lines", _CHANGES_SCHEMA, BY_RUN_DATE
    )
    runs = read_table(spark, data_dir, "runs")
    archive = read_archive(spark, data_dir)

    def summarize(selected_runs: DataFrame, parsed_dfs: list[DataFrame]) -> DataFrame:
        parsed_archive = ParsedArchive(*(df.drop("late") for df in parsed_dfs))
        lines = attach_markers(
            stack_cadences(selected_runs, archive.feeds, parsed_archive, rules),
            archive.markers,
        )
        return lines.select(*summary_table.schema.names)

    with scratch_tables(spark) as materialize:
        fetch_times = archive.pages.select("run_id", "fetched_at").union(
            archive.workbooks.select("run_id", "fetched_at")
        )
        last_fetches = flag_late_fetches(
            fetch_times.groupBy("run_id").agg(F.max("fetched_at").alias("fetched_at")),
            runs,
            grace_seconds,
        )
        late_runs = materialize(
            deduplicate_runs(runs).join(
                last_fetches.filter("late"), "run_id", "left_semi"
            )
        )
        new_runs = materialize(
            deduplicate_runs(runs).join(summary_table.read(), "run_id", "left_anti")
        )
        pending_runs = late_runs.union(new_runs)
        index_pages, reports, sheets = read_everything(
            archive.of_runs(pending_runs) if summary_table.dates else archive, rules
        )
        deduplicated_dfs = (
            index_pages.dropDuplicates(["capture_id"]),
            reports.dropDuplicates(["capture_id"]),
            sheets,
        )
        flagged_dfs = [
            materialize(flag_late_fetches(df, pending_runs, grace_seconds))
            for df in deduplicated_dfs
        ]

        on_time_lines = materialize(
            summarize(pending_runs, [df.filter("not late") for df in flagged_dfs])
        )
        reprocessed_lines = materialize(summarize(late_runs, flagged_dfs))
        summary_table.swap(
            new_runs, ["run_id"], on_time_lines.join(new_runs, "run_id", "left_semi")
        )
        changes_table.swap(
            late_runs, ["run_id"], find_changed_lines(on_time_lines, reprocessed_lines)
        )
        summary_table.swap(late_runs, ["run_id"], reprocessed_lines)
    return changes_table.read()


def trial_extraction_rules(
    spark: SparkSession,
    data_dir: str,
    readings_dir: str | None = None,
    trial_rules: Rules = TRIAL_RULES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the full archive with ``trial_rules``, and return the report lines that would differ from the baseline.

    Nothing is published. Parse results for both rule sets are cached in ``readings_dir``, so later trials parse
    only new documents and the document types whose rules changed. The first trial parses each page once for both
    rule sets.
    """
    runs = read_table(spark, data_dir, "runs")
    archive = read_archive(spark, data_dir)
    parser = reader(
        readings_dir or new_scratch_path(spark, "readings"),
        together=(rules, trial_rules),
    )
    return compare_rule_results(
        *(
            price_summary(runs, archive, rule_set, parser)
            for rule_set in (rules, trial_rules)
        )
    )
