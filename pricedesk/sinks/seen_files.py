"""Checkpoint the input files a job has processed so that its next execution can skip them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.sinks.growing import AppendOnlyTable
from pricedesk.sources.tables import read_table, table_files
from pricedesk.workspace import scratch_tables


@contextmanager
def unseen_runs(
    spark: SparkSession, data_dir: str, tables: Sequence[str], folder: str
) -> Iterator[DataFrame | None]:
    """Yield the run_id and run_date of rows in new or modified files of ``tables``, or None if no files changed.

    Other files modified within the same time range are also read. Files are checkpointed in ``folder`` only after the
    block exits without an error, so they are reprocessed after a failure.
    """
    listings = (
        table_files(spark, data_dir, name).withColumn("part", F.lit(name))
        for name in tables
    )
    files = reduce(DataFrame.union, listings)
    checkpoint = AppendOnlyTable(spark, folder, files.drop("part").schema)
    with scratch_tables(spark) as store:
        new_files = store(
            files.join(checkpoint.read(tables), checkpoint.schema.names, "left_anti")
        )
        # Re-list the tables after identifying the new files, so no file is checkpointed without being read.
        key_dfs = [
            read_table(spark, data_dir, name, (min_mtime, max_mtime)).select(
                "run_id", "run_date"
            )
            for name, min_mtime, max_mtime in new_files.groupBy("part")
            .agg(F.min("modified"), F.max("modified"))
            .collect()
        ]
        yield reduce(DataFrame.union, key_dfs) if key_dfs else None
        if key_dfs:
            checkpoint.append(new_files)
