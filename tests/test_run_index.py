"""Tests for the run-to-date index: a small batch reads only its own index buckets and date partitions."""

import re
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from pricedesk.plans.reports.upkeep import index_archive_runs, refresh_published_reports
from pricedesk.sinks.growing import AppendOnlyTable
from pricedesk.sinks.pages import PageStore
from pricedesk.sinks.run_index import RunIndex, with_run_index
from pricedesk.sources.archive import read_archive
from pricedesk.streaming.reports import IncrementalSummary
from tests import builders as b
from tests.brute_force import group_rows
from tests.comparing import assert_rows
from tests.faults import SimulatedCrash, corrupt_files, crash_at_commit

DAYS = [date(2024, 1, 8) + timedelta(days=n) for n in range(10)]
# Use random IDs so that ID ranges do not correlate with dates.
RUNS = [
    b.run(run_id, DAYS[n % 10])
    for n, run_id in enumerate(Random(1).sample(range(1 << 40), 30))
]


def write_fetch_files(
    folder: Path, name: str, table_rows: dict[str, list[dict]]
) -> None:
    """Write one file per run_date partition to the report_pages and workbooks tables."""
    for table in ("report_pages", "workbooks"):
        for (day,), rows in group_rows(table_rows[table], "run_date").items():
            (partition_dir := folder / f"{table}.parquet" / f"run_date={day}").mkdir(
                parents=True, exist_ok=True
            )
            pq.write_table(
                b.arrow_table(table, rows).drop_columns("run_date"),
                partition_dir / f"{name}.parquet",
            )


@pytest.fixture
def archive_dir(tmp_path_factory) -> Path:
    """Build a date-partitioned archive in which one run's daily report is recorded under a different date."""
    folder = tmp_path_factory.mktemp("an archive")
    runs = list(map(b.complete_run, RUNS))
    runs[3]["report_pages"][2]["run_date"] = DAYS[7]
    write_fetch_files(folder, "first", b.union_tables(*runs))
    for name, rows in {"feeds": b.FEEDS, "markers": b.MARKERS}.items():
        pq.write_table(b.arrow_table(name, rows), folder / f"{name}.parquet")
    return folder


def corrupt_dates_except(folder: Path, *days: date) -> None:
    """Corrupt all date partitions except `days` and the first date, whose files are read for schema validation."""
    intact_partitions = [f"run_date={day}" for day in (DAYS[0], *days)]
    corrupt_files(
        file
        for file in folder.glob("*/run_date=*/*")
        if file.parent.name not in intact_partitions
    )


def test_single_run_batch_reads_one_bucket_and_its_own_partitions(
    spark, archive_dir, out_dir
):
    IncrementalSummary(spark, out_dir, read_archive(spark, str(archive_dir))).apply(
        b.make_dataframe(spark, "runs", RUNS[:1]), 0
    )
    batch = b.make_dataframe(spark, "runs", RUNS[3:4])
    index_dir = f"{out_dir}/current_reports/run_index"
    [bucket] = {
        re.search("part=[0-9]+", file)[0]
        for file in RunIndex(spark, index_dir).pairs_of(batch).inputFiles()
    }
    corrupt_files(
        file
        for file in Path(index_dir).glob("*/runs/*/*/*.parquet")
        if file.parent.name != bucket
    )
    corrupt_dates_except(archive_dir, DAYS[3], DAYS[7])

    job = IncrementalSummary(spark, out_dir, read_archive(spark, str(archive_dir)))
    job.apply(batch, 1)
    monday_id = RUNS[0]["run_id"]
    thursday_id = RUNS[3]["run_id"]
    assert_rows(
        job.result().groupBy("run_id", "status").count(),
        [(monday_id, "ok", 4), (thursday_id, "ok", 3)],
    )


def test_indexes_only_new_and_changed_files_even_after_crash(
    spark, archive_dir, out_dir, monkeypatch
):
    def lookup_dates(run: dict) -> list[date]:
        archive = with_run_index(
            read_archive(spark, str(archive_dir)), out_dir, buckets=4
        )
        return sorted(archive.find_dates(b.make_dataframe(spark, "runs", [run])))

    assert lookup_dates(RUNS[3]) == [DAYS[3], DAYS[7]] and lookup_dates(b.run(5)) == []
    corrupt_dates_except(archive_dir)
    write_fetch_files(
        archive_dir, "late", b.complete_run(RUNS[3] | {"run_date": DAYS[9]})
    )
    write_fetch_files(archive_dir, "first", b.complete_run(b.run(5, DAYS[2])))

    def append_or_crash(
        table: AppendOnlyTable, rows, original_append=AppendOnlyTable.append
    ) -> None:
        if table.path.endswith("files"):
            raise SimulatedCrash
        original_append(table, rows)

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(AppendOnlyTable, "append", append_or_crash)
        lookup_dates(RUNS[3])
    assert lookup_dates(RUNS[3]) == [DAYS[3], DAYS[7], DAYS[9]] and lookup_dates(
        b.run(5)
    ) == [DAYS[2]]
    assert len(list(Path(out_dir).glob("*/runs/load=*"))) == 3


def test_stale_index_finds_runs_indexed_by_another_job(spark, archive_dir, out_dir):
    stale_index = RunIndex(spark, out_dir)
    assert (
        index_archive_runs(spark, str(archive_dir), out_dir)
        .filter("n_dates = 2")
        .count()
        == 1
    )
    corrupt_dates_except(archive_dir)
    stale_index.cover(str(archive_dir))
    assert sorted(stale_index.dates_of(b.make_dataframe(spark, "runs", RUNS[3:4]))) == [
        DAYS[3],
        DAYS[7],
    ]


def test_refresh_reprocesses_only_runs_with_late_rows_even_after_crash(
    spark, archive_dir, out_dir
):
    def write_runs(name: str, runs: list[dict]) -> None:
        (archive_dir / "runs.parquet").mkdir(exist_ok=True)
        pq.write_table(
            b.arrow_table("runs", runs),
            archive_dir / "runs.parquet" / f"{name}.parquet",
        )

    def refresh_prompt_prices():
        reports = refresh_published_reports(spark, str(archive_dir), out_dir)
        return reports.filter("ordinal = 0").select("run_date", "value")

    write_runs("first", RUNS[1:3])
    assert_rows(refresh_prompt_prices(), [(DAYS[1], 312.5), (DAYS[2], 312.5)])

    corrupt_dates_except(archive_dir, DAYS[1], DAYS[3], DAYS[7])
    write_runs("late", RUNS[3:4])
    refetch = b.capture(
        1, b.daily_page("January 1 to 3"), url=f"{b.SITE}/d", by=RUNS[1], seconds=90_000
    )
    write_fetch_files(archive_dir, "late", {"report_pages": [refetch], "workbooks": []})
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        refresh_prompt_prices()
    expected = [(DAYS[1], 2.0), (DAYS[2], 312.5), (DAYS[3], 312.5)]
    assert_rows(refresh_prompt_prices(), expected)

    corrupt_files(archive_dir.glob("*/**/*.parquet"))
    assert_rows(refresh_prompt_prices(), expected)


@pytest.mark.parametrize("first_buckets", [8, 2])
def test_page_store_reads_only_partitions_of_incoming_runs(
    spark, out_dir, first_buckets
):
    def load_captures(buckets: int, *captures: dict) -> PageStore:
        store = PageStore(spark, out_dir, buckets)
        store.load(b.make_dataframe(spark, "report_pages", list(captures)))
        return store

    load_captures(
        first_buckets, *(b.capture(n, "old", by=run) for n, run in enumerate(RUNS))
    )
    load_captures(8)
    boundary_runs = [
        min(RUNS, key=lambda run: run["run_id"]),
        max(RUNS, key=lambda run: run["run_id"]),
    ]
    partitions = [f"day={run['run_date']}" for run in boundary_runs]
    corrupt_files(
        file
        for file in Path(out_dir).glob("page_store/*/day=*/*.parquet")
        if file.parent.name not in partitions
    )

    store = load_captures(
        8,
        *(
            b.capture(100 + n, "new", by=run, seconds=400_000)
            for n, run in enumerate(boundary_runs)
        ),
    )
    rewritten = spark.read.parquet(
        *(
            file
            for file in store.read().inputFiles()
            if file.split("/")[-2] in partitions
        )
    )
    partition_runs = [run for run in RUNS if f"day={run['run_date']}" in partitions]
    expected = [
        (run["run_id"], "new" if run in boundary_runs else "old")
        for run in partition_runs
    ]
    assert_rows(rewritten.select("run_id", "html"), expected)
