"""Tests for executor-side directory listing and incremental ingestion that reads each file once."""

import os
import tracemalloc
from datetime import date
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from pricedesk.plans.pages.intake import scan_report_pages
from pricedesk.plans.sheets.workbooks import scan_workbook_files
from pricedesk.sinks.loaded_files import FileIngestionTable
from pricedesk.sources import file_tree
from pricedesk.sources.files import PAGE_FILES, WORKBOOK_FILES
from pricedesk.workspace import materialize
from tests import builders as b
from tests.comparing import assert_rows, collect_sorted_rows
from tests.faults import SimulatedCrash, corrupt_files, crash_at_commit


@pytest.fixture
def tree(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("a tree")


def write_file(root: Path, day: int, name: str, content: bytes) -> Path:
    file = root / f"run_date=2024-01-{day:02d}" / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    return file


def write_page(root: Path, day: int, capture_id: int, html: str) -> Path:
    return write_file(root, day, f"role=report/{capture_id}.html", html.encode())


def test_recursive_listing_skips_hidden_and_non_matching_files(spark, tree):
    expected_files = [
        write_file(tree, 1, name, name.encode())
        for name in ("1.txt", "a/b.txt/c é%20/2.txt")
    ]
    for name in (".3.txt", "_draft/4.txt", "5.txt.crc"):
        write_file(tree, 1, name, b"")
    (tree / "dangling.txt").symlink_to(tree / "nowhere")
    files_df = file_tree.list_files(spark, str(tree), "txt", materialize)
    assert_rows(
        files_df.select("path", "n_bytes"),
        [(str(file), file.stat().st_size) for file in expected_files],
    )


def test_listing_follows_symlinks_and_skips_cycles(spark, tree):
    file_a = write_file(tree, 1, "1.txt", b"a")
    file_b = write_file(tree, 2, "2.txt", b"bc")
    (file_a.parent / "up").symlink_to(tree)
    (file_a.parent / "next").symlink_to(file_b.parent)
    (file_b.parent / "back").symlink_to(file_a.parent)
    (tree / "itself.txt").symlink_to(tree / "itself.txt")
    expected = [
        (file_a, 1),
        (file_b, 2),
        (file_a.parent / "next/2.txt", 2),
        (file_b.parent / "back/1.txt", 1),
    ]
    files_df = file_tree.list_files(spark, str(tree), "txt", materialize)
    assert_rows(
        files_df.select("path", "n_bytes"),
        [(str(file), n_bytes) for file, n_bytes in expected],
    )


def test_listing_distributes_stat_calls_and_tolerates_concurrent_deletes(spark, tree):
    file_to_delete, *remaining_files = (
        write_file(tree, 1, f"{i}.txt", b"x" * i) for i in range(400)
    )

    def materialize_and_delete_file(df):
        materialized_df = materialize(df)
        file_to_delete.unlink(missing_ok=True)
        return materialized_df

    files_df = file_tree.list_files(
        spark, str(file_to_delete.parent), "txt", materialize_and_delete_file
    )
    assert_rows(
        files_df.select("path", "n_bytes"),
        [(str(file), file.stat().st_size) for file in remaining_files],
    )
    assert max(
        collect_sorted_rows(files_df.groupBy(F.input_file_name()).count(), "count")
    ) < (len(remaining_files) / 2,)


@pytest.mark.parametrize(
    "job, name",
    [(scan_report_pages, "role=report/%s.html"), (scan_workbook_files, "%s.xlsx")],
)
def test_date_range_load_prunes_partitions_and_preserves_existing_rows(
    spark, tree, out_dir, job, name
):
    for day in (4, 5, 6, 7):
        write_file(tree, day, name % day, b"x")
    # Any run that lists this file fails on its invalid name.
    write_file(tree, 8, name % "stray", b"x")

    def load_days(**date_range):
        return job(spark, str(tree), out_dir, **date_range).selectExpr("day(run_date)")

    assert_rows(load_days(first=date(2024, 1, 5), last=date(2024, 1, 6)), [(5,), (6,)])
    assert_rows(load_days(first=date(2024, 1, 9)), [(5,), (6,)])
    assert_rows(load_days(last=date(2024, 1, 4)), [(4,), (5,), (6,)])


def test_listing_on_other_file_systems_matches_local_behavior(tree):
    file = write_file(tree, 1, "1.txt", b"abc")
    write_file(tree, 1, "inner/_hidden", b"")
    write_file(tree, 1, "_hidden", b"")
    entries = sorted(
        file_tree._iter_entries(
            SubTreeFileSystem(str(tree), LocalFileSystem()), file.parent.name
        )
    )
    assert entries[0] == (
        f"{file.parent.name}/1.txt",
        3,
        file.stat().st_mtime_ns,
        False,
    )
    assert [(path, is_dir) for path, *_, is_dir in entries[1:]] == [
        (f"{file.parent.name}/inner", True)
    ]


@pytest.mark.parametrize(
    "job, name",
    [(scan_report_pages, "role=report/%d.html"), (scan_workbook_files, "%d.xlsx")],
)
def test_driver_usage_does_not_grow_with_file_count(spark, tmp_path_factory, job, name):
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )

    def measure_driver_usage(n_files: int) -> tuple[int, int]:
        """Return the number of files Spark listed on the driver and the driver's peak Python memory in bytes."""
        root = tmp_path_factory.mktemp("crowd")
        initial_count = files_discovered.getCount()
        for i in range(n_files):
            write_file(root, 5, name % i, b"x")
        tracemalloc.start()
        assert job(spark, str(root)).count() == n_files
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return files_discovered.getCount() - initial_count, peak_bytes

    (small_listed_count, small_peak_bytes), (large_listed_count, large_peak_bytes) = (
        measure_driver_usage(20),
        measure_driver_usage(12_000),
    )
    assert (
        large_listed_count < small_listed_count + 30
        and large_peak_bytes < small_peak_bytes + 200_000
    )


def test_incremental_load_reads_only_new_and_modified_pages(spark, tree, out_dir):
    unchanged_file = write_page(tree, 4, 1, "one")
    modified_file = write_page(tree, 5, 2, "two")
    _ = write_page(tree, 6, 3, "three")
    unchanged_partition_files = {
        file
        for file in scan_report_pages(spark, str(tree), out_dir).inputFiles()
        if "01-04" in file
    }
    corrupt_files([unchanged_file])
    modified_file.write_text("second")
    write_page(tree, 5, 4, "")
    os.utime(write_page(tree, 7, 3, "outdone"), (1, 1))
    write_page(tree, 8, 3, "moved")

    pages_df = scan_report_pages(spark, str(tree), out_dir)
    expected = [(1, 4, "one"), (2, 5, "second"), (3, 8, "moved"), (4, 5, "")]
    assert_rows(pages_df.selectExpr("capture_id", "day(run_date)", "html"), expected)
    assert unchanged_partition_files < set(pages_df.inputFiles())
    assert (
        FileIngestionTable(spark, out_dir, "loaded_pages", PAGE_FILES).load(str(tree))
        == 0
    )


def test_appends_late_arriving_pages_without_reading_stored_pages(spark, tree, out_dir):
    write_page(tree, 4, 1, "one")
    write_page(tree, 5, 2, "two")
    scan_report_pages(spark, str(tree), out_dir)
    original_contents = {
        file: file.read_bytes()
        for file in Path(out_dir, "loaded_pages").rglob("*.parquet")
    }

    corrupt_files(original_contents)
    write_page(tree, 4, 3, "late")
    pages_df = scan_report_pages(spark, str(tree), out_dir)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_rows(
        pages_df.selectExpr("capture_id", "day(run_date)", "html"),
        [(1, 4, "one"), (2, 5, "two"), (3, 4, "late")],
    )


def test_corrupted_workbook_keeps_existing_row_until_replaced_by_same_key(
    spark, tree, out_dir
):
    xlsx_bytes = b.xlsx_from_grid(b.SHEET)
    table = FileIngestionTable(spark, out_dir, "workbooks", WORKBOOK_FILES)
    # The truncated file is intentionally corrupt.
    for day, content, expected_day in (
        (4, xlsx_bytes, 4),
        (4, xlsx_bytes[:50], 4),
        (5, xlsx_bytes, 5),
    ):
        write_file(tree, day, "1.xlsx", content)
        table.load(str(tree))
        assert_rows(
            table.rows().selectExpr("download_id", "day(run_date)", "content"),
            [(1, expected_day, xlsx_bytes)],
        )


def test_interrupted_load_resumes_after_last_committed_batch(spark, tree, out_dir):
    pages = [
        (capture_id, 1 + capture_id % 20, "ten bytes!") for capture_id in range(40)
    ]
    for capture_id, day, html in pages:
        write_page(tree, day, capture_id, html)
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        FileIngestionTable(spark, out_dir, "pages", PAGE_FILES).load(
            str(tree), portion_bytes=200
        )

    table = FileIngestionTable(spark, out_dir, "pages", PAGE_FILES)
    ingested_files = [
        Path(path) for (path,) in collect_sorted_rows(table.files(), "path")
    ]
    assert 0 < len(ingested_files) == table.rows().count() < 40 and len(
        {file.parent for file in ingested_files}
    ) * 2 == len(ingested_files)
    corrupt_files(ingested_files)
    assert table.load(str(tree)) == 40 - len(ingested_files)
    assert_rows(table.rows().selectExpr("capture_id", "day(run_date)", "html"), pages)


def test_incremental_load_skips_unchanged_workbooks_and_unquarantines_repaired_ones(
    spark, tree, out_dir
):
    xlsx_bytes = b.xlsx_from_grid(b.SHEET)
    # The truncated files are intentionally corrupt.
    valid_file = write_file(tree, 4, "1.xlsx", xlsx_bytes)
    repaired_file = write_file(tree, 5, "2.xlsx", xlsx_bytes[:50])
    _ = write_file(tree, 5, "3.xlsx", b"")
    scan_workbook_files(spark, str(tree), out_dir)
    corrupt_files([valid_file])
    repaired_file.write_bytes(xlsx_bytes)
    write_file(tree, 6, "4.xlsx", xlsx_bytes[:60])

    result_df = scan_workbook_files(spark, str(tree), out_dir)
    assert_rows(
        result_df.select("download_id", "readable"),
        [(1, True), (2, True), (3, False), (4, False)],
    )
    table = FileIngestionTable(spark, out_dir, "loaded_workbooks", WORKBOOK_FILES)
    assert_rows(
        table.rows().select("download_id", "content"),
        [(1, xlsx_bytes), (2, xlsx_bytes)],
    )
    assert_rows(table.quarantine().select("download_id"), [(3,), (4,)])
