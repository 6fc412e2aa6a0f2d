"""Scratch storage for intermediate tables and unnamed outputs, in a directory shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. If it is unset, only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pricedesk-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it as Parquet in the shared directory, where it survives executor loss.

    Compared with a cache or an RDD checkpoint, a Parquet table supports column pruning and
    gives the optimizer accurate size statistics.
    """
    return _materialize(rows, new_scratch_path(rows.sparkSession, "step"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``materialize`` function whose tables are deleted on exit and must not be read afterwards."""
    scratch_dir = new_scratch_path(spark, "scratch")
    table_ids = count()
    try:
        yield lambda rows: _materialize(rows, f"{scratch_dir}/{next(table_ids)}")
    finally:
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


@contextmanager
def scratch_parts(
    rows: DataFrame, part: Column
) -> Iterator[Callable[[object], DataFrame]]:
    """Write rows partitioned by ``part`` in one pass and yield a partition reader. Files are deleted on exit."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        rows.withColumn("part", part).write.parquet(scratch_dir, partitionBy="part")
        yield lambda value: spark.read.schema(rows.schema).parquet(
            f"{scratch_dir}/part={value}"
        )
    finally:
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of completed shuffles to free executor disk space.

    Spark deletes shuffle files once their plans are garbage collected, but only forces a GC every 30 minutes. It also
    retains the plan of the last query, so a trivial query is run first.
    """
    spark.sql("SELECT 1").collect()
    spark._jvm.System.gc()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def resolve_arrow_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI that Spark uses for a location, with an Arrow-compatible scheme."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work that costs far more per byte than Spark assumes."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
