"""Plain Parquet outputs for results that a job recomputes on every execution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SMALL_UPDATE_BYTES = 64 << 20
_SMALL_UPDATE_TASKS = 128


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_column: str,
    file_format: str = "parquet",
    **options,
) -> None:
    """Write ``df`` partitioned by one column, forwarding the save mode and options to the writer.

    Rebalancing produces few files per partition while splitting skewed partitions across tasks. However, it is
    size-based and would write all files of a small update in one task, so small updates are repartitioned across
    the available cores instead.
    """
    if _estimate_input_bytes(df) <= _SMALL_UPDATE_BYTES:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = df.repartition(
            min(parallelism, _SMALL_UPDATE_TASKS), partition_column
        )
    else:
        repartitioned_df = df.hint("rebalance", partition_column)
    repartitioned_df.write.save(
        path, file_format, partitionBy=partition_column, **options
    )


def write_table(
    df: DataFrame, path: str, partition_column: str | None = None
) -> DataFrame:
    """Write ``df``, optionally partitioned by a column, and return the stored table.

    A rerun overwrites only the partitions it writes, or the whole table if it is unpartitioned.
    """
    if partition_column is None:
        df.write.parquet(path, mode="overwrite")
    else:
        write_partitioned(
            df,
            path,
            partition_column,
            mode="overwrite",
            partitionOverwriteMode="dynamic",
        )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_with_quarantine(df: DataFrame, is_valid: Column, path: str) -> DataFrame:
    """Write ``<path>/shelf=accepted`` and ``<path>/shelf=quarantine`` in one pass and return the rows of both.

    Rows contain entire documents, so they are not shuffled. Each task sorts its own rows by run date,
    which lets readers skip row groups.
    """
    labeled_df = df.withColumn(
        "shelf", F.when(is_valid, "accepted").otherwise("quarantine")
    )
    writer = labeled_df.sortWithinPartitions("shelf", "run_date").write.partitionBy(
        "shelf"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(labeled_df.schema).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and that needs no tasks to evaluate."""
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the plan's input relations. Relations of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
