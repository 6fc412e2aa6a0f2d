"""Retention deletes expired reports and captures from disk and preserves everything else."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricedesk.operators import summary
from pricedesk.plans.reports.records import prune_capture_archive
from pricedesk.sinks.captures import CaptureStore
from pricedesk.sinks.snapshots import BY_RUN_DATE, SnapshotTable
from pricedesk.sources.archive import Archive, read_archive
from pricedesk.sources.tables import read_stream, read_table
from pricedesk.streaming.reports import IncrementalSummary
from tests import brute_force
from tests import builders as b
from tests.brute_force import select_columns
from tests.comparing import assert_rows
from tests.faults import SimulatedCrash, crash_at_commit, crash_at_deletion

RETENTION_COLUMNS = ["run_id", "state", "n_summary_rows", "n_source_rows"]
LAST_GRACE_DAY = date(2024, 4, 1)


def read_values_on_disk(folder: str, table_glob: str, column: str) -> set:
    """Return a column's distinct values across all Parquet files of the matching tables, ignoring manifests."""
    files = Path(folder).glob(f"{table_glob}/**/*.parquet")
    return {
        value
        for file in files
        for value in pq.ParquetFile(file).read([column])[column].to_pylist()
    }


def data_file_sizes(folder: str | Path) -> dict[Path, int]:
    return {file: file.stat().st_size for file in Path(folder).rglob("*.parquet")}


def test_stream_deletes_folders_superseded_by_its_batches(
    spark, tables, tmp_path, out_dir
):
    (inbox := tmp_path / "runs").mkdir()
    for run_id in (1, 2):
        pq.write_table(
            b.arrow_table("runs", [b.run(run_id)]), inbox / f"{run_id}.parquet"
        )
    job = IncrementalSummary(spark, out_dir, read_archive(spark, tables()))
    result = job.drain(
        read_stream(spark, str(tmp_path), "runs", bytes_per_batch=1), grace=timedelta()
    )
    assert_rows(result.groupBy("run_id").count(), [(2, 5)])
    assert (
        job.tables()[0].version == 2
        and len(list(Path(job.folder).glob("*/version=*"))) == 2
    )


def test_cleanup_preserves_folders_of_update_that_may_still_commit(spark, out_dir):
    table = SnapshotTable(spark, out_dir, "run_id bigint, run_date date", BY_RUN_DATE)
    rows = [b.run(1)]
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        table.replace((), b.make_dataframe(spark, "runs", rows))
    assert table.drop_superseded() == [] and read_values_on_disk(
        out_dir, "*", "run_id"
    ) == {1}
    table.replace((), b.make_dataframe(spark, "runs", [b.run(2)]))
    assert table.drop_superseded() == [] and read_values_on_disk(
        out_dir, "*", "run_id"
    ) == {2}


def test_pruning_deletes_expired_items_from_disk_without_changing_reports(
    spark, odd_dir, out_dir
):
    with crash_at_deletion(1), pytest.raises(SimulatedCrash):
        prune_capture_archive(spark, odd_dir, out_dir)
    [unpruned_bytes] = (
        sum(data_file_sizes(folder).values())
        for folder in Path(out_dir).glob("report_pages/version=000001-*")
    )
    items = prune_capture_archive(spark, odd_dir, out_dir).collect()
    assert any(item.action == "expired" for item in items)
    for kind, table, key in (
        ("page", "report_pages", "capture_id"),
        ("workbook", "workbooks", "download_id"),
    ):
        retained_ids = {
            item.item_id
            for item in items
            if item.kind == kind and item.action != "expired"
        }
        assert read_values_on_disk(out_dir, table, key) == retained_ids
    assert sum(data_file_sizes(f"{out_dir}/report_pages").values()) < unpruned_bytes

    original = read_archive(spark, odd_dir)
    store = CaptureStore(spark, out_dir)
    pruned = Archive(
        original.feeds,
        original.markers,
        store.table("page").read(),
        store.table("workbook").read(),
    )
    result = summary.price_summary(read_table(spark, odd_dir, "runs"), pruned).select(
        *summary.SUMMARY_COLUMNS, "url"
    )
    assert_rows(result, select_columns(brute_force.summary(odd_dir), result.columns))
