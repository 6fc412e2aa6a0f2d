"""Tests for keyed snapshot table updates, the file sink and the shared workspace folder."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from pricedesk.operators.latest import get_latest_records
from pricedesk.sinks.files import write_files
from pricedesk.sinks.manifests import TableFolder
from pricedesk.sinks.snapshots import (
    MAX_FRAGMENTS,
    ConcurrentUpdateError,
    PartitionSpec,
    SnapshotTable,
)
from pricedesk.sources.files import scan_files
from pricedesk.workspace import materialize, get_shared_folder
from tests.comparing import assert_rows, collect_sorted_rows
from tests.faults import fail_first_task_attempt

SCHEMA = "key int, day date, revision int"
ONE, TWO, THREE = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def open_table(spark, out_dir):
    def _open_table() -> SnapshotTable:
        return SnapshotTable(spark, out_dir, SCHEMA, PartitionSpec("day", "day"))

    _open_table().replace(
        (), spark.createDataFrame([(1, ONE, 0), (2, TWO, 0)], SCHEMA), {"mark": 7}
    )
    return _open_table


def test_upsert_rewrites_only_affected_partitions_and_can_move_a_row(spark, open_table):
    table = open_table()
    old_snapshot = table.read()
    untouched_files = table.read([TWO]).inputFiles()
    changes = spark.createDataFrame([(1, THREE, 1)], SCHEMA)
    assert table.upsert(
        changes, ["key"], lambda df: get_latest_records(df, ["key"], ["revision"])
    ) == {ONE, THREE}

    table = open_table()
    assert_rows(table.read(), [(1, THREE, 1), (2, TWO, 0)])
    assert_rows(old_snapshot, [(1, ONE, 0), (2, TWO, 0)])
    assert table.read([TWO]).inputFiles() == untouched_files
    assert table.notes == {"mark": 7}
    assert [folder.rpartition("/")[2] for folder in table.superseded_folders()] == [
        "day=2024-01-01"
    ]


def test_extend_preserves_existing_files_until_partition_needs_compaction(
    spark, open_table
):
    initial_files = set(open_table().read().inputFiles())
    keys = range(10, 10 + MAX_FRAGMENTS)
    for key in keys:
        assert (
            initial_files <= set(open_table().read().inputFiles())
            and open_table().superseded_folders() == []
        )
        open_table().extend(spark.createDataFrame([(key, ONE, 0)], SCHEMA), {ONE})
    assert (
        len(open_table().read([ONE]).inputFiles()) == 1
        and len(open_table().superseded_folders()) == MAX_FRAGMENTS
    )

    deletes = spark.createDataFrame([(2, TWO), (1, THREE)], "key int, day date")
    open_table().extend(
        spark.createDataFrame([(2, THREE, 1)], SCHEMA), {THREE}, deletes
    )
    assert_rows(
        open_table().read(),
        [(1, ONE, 0), (2, THREE, 1), *((key, ONE, 0) for key in keys)],
    )


def test_latest_manifest_is_found_after_each_commit(spark, out_dir):
    folder = TableFolder(spark, out_dir)
    assert folder.newest_manifest() is None
    for version in range(1, 35):
        assert folder.commit({"number": version}) and folder.newest_manifest() == {
            "number": version
        }


def test_delete_rejects_folders_not_named_by_the_application(spark, tmp_path):
    (tmp_path / "found").mkdir()
    with pytest.raises(PermissionError):
        TableFolder(spark, str(tmp_path)).delete("found")
    assert (tmp_path / "found").exists()


def test_replace_rejects_implicit_partition_overwrite(spark, open_table):
    with pytest.raises(ValueError, match="not being replaced"):
        open_table().replace([ONE], spark.createDataFrame([(3, TWO, 0)], SCHEMA))
    assert open_table().version == 1


def test_stale_writer_raises_concurrent_update_error(open_table):
    first, second = open_table(), open_table()
    first.replace([ONE], first.read([]))
    with pytest.raises(ConcurrentUpdateError):
        second.replace([TWO], second.read([]))
    assert_rows(open_table().read(), [(2, TWO, 0)])


def test_exactly_one_concurrent_commit_succeeds(spark, out_dir):
    folder = TableFolder(spark, out_dir)
    barrier = Barrier(8, timeout=60)
    names = [f"{n}.json" for n in range(30)]

    def publish(name: str, writer_id: int) -> bool:
        barrier.wait()
        return folder.publish(name, str(writer_id))

    with ThreadPoolExecutor(8) as pool:
        for name in names:
            succeeded = list(pool.map(publish, [name] * 8, range(8)))
            assert succeeded.count(True) == 1 and folder.read(name) == str(
                succeeded.index(True)
            )
    assert {file.name for file in Path(out_dir).iterdir()} == set(names)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_task_retries_leave_no_duplicate_or_partial_files(spark, settings, out_dir):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    files = spark.range(200).selectExpr(
        "concat(id % 3, '/', id, '.txt') path",
        "binary(repeat(string(id), 999)) content",
    )
    assert write_files(fail_first_task_attempt(files), out_dir) == 200
    assert_rows(
        scan_files(spark, out_dir, "txt").select("content"),
        collect_sorted_rows(files, "content"),
    )
