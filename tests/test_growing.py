"""Tests for append-only tables: small-file compaction, concurrent writers and crash recovery."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from pricedesk.sinks.growing import MERGE_AT, AppendOnlyTable
from pricedesk.sinks.manifests import TableFolder
from tests.comparing import assert_rows
from tests.faults import SimulatedCrash, simulate_restart, crash_at_call


@pytest.fixture
def open_table(spark, out_dir):
    return lambda: AppendOnlyTable(
        spark, out_dir, StructType().add("id", "long"), ["id"]
    )


@pytest.fixture
def ids(spark):
    return lambda start, end: spark.range(start, end, numPartitions=1).selectExpr(
        "id", "pmod(id, 2) as part"
    )


def test_compacts_small_loads_without_rewriting_large_load(open_table, ids):
    open_table().append(ids(-100_000, 0))
    large_load_files = set(open_table().read([1]).inputFiles())
    for start in range(0, 4 * MERGE_AT, 2):
        open_table().append(ids(start, start + 2))
        files = set(open_table().read([1]).inputFiles())
        assert large_load_files < files and len(files) <= MERGE_AT
    assert_rows(
        open_table().read([1]).filter("id > -3"),
        [(odd_id,) for odd_id in range(-1, 4 * MERGE_AT, 2)],
    )


def test_interleaved_writers_preserve_all_rows(open_table, ids):
    writer_a, writer_b = open_table(), open_table()
    writer_a.append(ids(0, 2))
    writer_b.append(ids(2, 4))
    writer_a.append(ids(4, 4))
    writer_a.append(ids(4, 6))
    assert_rows(open_table().read([0, 1, 2]), [(i,) for i in range(6)])


def test_interrupted_compaction_preserves_rows_and_cleanup_deletes_only_own_loads(
    open_table, ids, out_dir
):
    with simulate_restart():
        open_table().append(ids(0, 1))
    [other_process_load] = Path(out_dir).glob("load=*")
    with crash_at_call(TableFolder, "commit", MERGE_AT), pytest.raises(SimulatedCrash):
        for i in range(1, MERGE_AT):
            open_table().append(ids(i, i + 1))
    snapshot_df = open_table().read([0, 1])

    open_table().append(ids(MERGE_AT, MERGE_AT + 1))
    assert snapshot_df.count() == MERGE_AT
    assert (
        open_table().drop_superseded() == [str(other_process_load)]
        and other_process_load.exists()
    )
    assert_rows(open_table().read([0, 1]), [(i,) for i in range(MERGE_AT + 1)])
    assert len(list(Path(out_dir).glob("load=*"))) == 3
