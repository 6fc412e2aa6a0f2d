"""Batch and streaming readers for the Parquet input tables, with schema validation."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from pricedesk.sources.schemas import SCHEMAS

_NO_FILES_ERROR = "UNABLE_TO_INFER_SCHEMA"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def check_schema(actual: StructType, expected: StructType, location: str) -> None:
    """Raise ``SchemaMismatch`` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: _type_name(field.dataType) for field in actual}
    mismatches = [
        f"{field.name} should be {_type_name(field.dataType)} but is {actual_types.get(field.name, 'absent')}"
        for field in expected
        if actual_types.get(field.name) != _type_name(field.dataType)
    ]
    if mismatches:
        raise SchemaMismatch(f"{location}: {'; '.join(mismatches)}")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    modified_range: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema.

    The stored schema is validated first, because Spark would silently fill a missing column with nulls. With
    ``modified_range``, only files whose modification times (see ``table_files``) fall in that range are read.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = SCHEMAS[name]
    check_schema(spark.read.parquet(path).schema, schema, path)
    df = spark.read.schema(schema).parquet(path)
    if modified_range:
        df = df.filter(
            F.unix_micros("_metadata.file_modification_time").between(*modified_range)
        )
    return df.select(*schema.names)


def table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of a table's files without opening them."""
    files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    return files.select(
        "path", "length", F.unix_micros("modificationTime").alias("modified")
    )


def read_stream(
    spark: SparkSession, inbox_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in ``<inbox_dir>/<name>``."""
    path = f"{inbox_dir}/{name}"
    try:
        check_schema(spark.read.parquet(path).schema, SCHEMAS[name], path)
    except AnalysisException as error:
        if error.getCondition() != _NO_FILES_ERROR:
            raise
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def _type_name(data_type: DataType) -> str:
    # Whether a stored timestamp is reported with or without a time zone depends on a session setting.
    return data_type.simpleString().removesuffix("_ntz")
