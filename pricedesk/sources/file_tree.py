"""Distributed listing and reading of directory trees with very many small files.

Spark's built-in readers keep a scan's entire file listing on the driver. Here the listing is a DataFrame: tasks
traverse the tree breadth-first, and separate tasks read the files. Any filesystem supported by Arrow works: a shared
mount available on all nodes, HDFS or an object store.

A mounted filesystem lists file names in bulk, but needs a stat call per file for its size and modification time.
Those calls are distributed across all tasks, so the task that lists a large directory only has to emit names.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.functions.columns import is_true
from pricedesk.workspace import Store, resolve_arrow_uri, get_task_count

FILE_SCHEMA = "path string, n_bytes bigint, modified_at timestamp_ntz"
FILE_COLUMNS = ["path", "n_bytes", "modified_at"]

# (path, size, mtime in nanoseconds, is_folder). The size is None if the entry still needs a stat call.
_Entry = tuple[str, int | None, int, bool]

_ENTRY_SCHEMA = f"{FILE_SCHEMA}, is_folder boolean"
_ENTRY = pa.struct(
    zip(
        [*FILE_COLUMNS, "is_folder"],
        [pa.string(), pa.int64(), pa.timestamp("us"), pa.bool_()],
    )
)
_ENTRIES_PER_BATCH = 10_000
_BATCH_BYTES, _TASK_BYTES = 16 << 20, 128 << 20
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 16 << 10


def list_files(
    spark: SparkSession,
    root: str,
    extension: str,
    store: Store,
    exclude: Column | None = None,
) -> DataFrame:
    """Recursively list files with ``extension`` as ``FILE_COLUMNS``, ignoring names that start with . or _.

    Directories whose ``path`` satisfies the ``exclude`` predicate are not traversed, nor are symlinks to ancestor
    directories. Files deleted during the listing are omitted.
    """
    location = resolve_arrow_uri(spark, root)
    num_tasks = get_task_count(spark)
    dirs = spark.range(1, numPartitions=1).select(
        F.lit(root_path(spark, root)).alias("path")
    )
    include = F.lit(True) if exclude is None else ~is_true(exclude)
    list_level = partial(
        _list_folder_batches, location=location, ending=f".{extension}"
    )
    levels = []
    while True:
        levels.append(store(dirs.filter(include).mapInArrow(list_level, _ENTRY_SCHEMA)))
        subdirs = levels[-1].filter("is_folder").select("path")
        if not (num_subdirs := subdirs.count()):
            break
        dirs = subdirs.repartition(min(num_subdirs, num_tasks), "path")

    files = reduce(DataFrame.union, levels).filter("not is_folder")
    if isinstance(FileSystem.from_uri(location)[0], LocalFileSystem):
        files = store(
            files.select("path")
            .repartition(num_tasks, "path")
            .mapInArrow(_stat_file_batches, _ENTRY_SCHEMA)
        )
    return files.select(FILE_COLUMNS)


def root_path(spark: SparkSession, root: str) -> str:
    """Return the path prefix shared by all files listed under ``root``."""
    return FileSystem.from_uri(resolve_arrow_uri(spark, root))[1]


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add each file's ``content`` to materialized ``list_files`` output. Reads are range-partitioned by path."""
    spark = files.sparkSession
    num_files, cost_bytes = files.agg(
        F.count("*"), F.sum(F.col("n_bytes") + _OPEN_COST_BYTES)
    ).first()
    num_tasks = max(
        math.ceil((cost_bytes or 1) / _TASK_BYTES),
        min(num_files, spark.sparkContext.defaultParallelism),
    )
    repartitioned_df = files.repartitionByRange(num_tasks, "path").sortWithinPartitions(
        "path"
    )
    read_contents = partial(_read_batches, location=resolve_arrow_uri(spark, root))
    return repartitioned_df.mapInArrow(
        read_contents, f"{files.schema.toDDL()}, content binary"
    )


def _list_folder_batches(
    batches: Iterator[pa.RecordBatch], location: str, ending: str
) -> Iterator[pa.RecordBatch]:
    fs, _ = FileSystem.from_uri(location)
    return _to_record_batches(
        (path, n_bytes, modified_ns, is_folder)
        for batch in batches
        for directory in batch["path"].to_pylist()
        for path, n_bytes, modified_ns, is_folder in _iter_entries(fs, directory)
        if is_folder or path.endswith(ending)
    )


def _stat_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs = LocalFileSystem()
    return _to_record_batches(
        (file_info.path, file_info.size, file_info.mtime_ns, False)
        for batch in batches
        for file_info in fs.get_file_info(batch["path"].to_pylist())
        if file_info.is_file
    )


def _to_record_batches(entries: Iterator[_Entry]) -> Iterator[pa.RecordBatch]:
    rows = (
        (path, n_bytes, modified_ns // 1000, is_folder)
        for path, n_bytes, modified_ns, is_folder in entries
    )
    while batch := list(islice(rows, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, _ENTRY))


def _iter_entries(fs: FileSystem, directory: str) -> Iterator[_Entry]:
    """Yield a directory's visible entries. Local listings are streamed; Arrow loads other listings all at once."""
    if isinstance(fs, LocalFileSystem):
        with os.scandir(directory) as entries:
            for entry in entries:
                if _is_visible(entry.name) and (
                    not entry.is_symlink() or _is_followable_symlink(Path(entry.path))
                ):
                    yield entry.path, None, 0, entry.is_dir()
    else:
        for entry in fs.get_file_info(FileSelector(directory)):
            if _is_visible(entry.base_name):
                yield entry.path, entry.size, entry.mtime_ns or 0, not entry.is_file


def _is_followable_symlink(link: Path) -> bool:
    """Return whether the symlink's target exists and is not an ancestor directory, which would create a cycle."""
    return link.exists() and not any(map(link.samefile, link.parents))


def _is_visible(name: str) -> bool:
    return not name.startswith((".", "_"))


def _read_batches(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    fs, _ = FileSystem.from_uri(location)
    for batch in batches:
        contents, n_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with fs.open_input_stream(path, compression=None) as stream:
                contents.append(stream.readall())
            n_bytes += len(contents[-1])
            if n_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, n_bytes = [], 0


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
