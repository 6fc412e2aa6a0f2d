"""File sink that writes one file per row directly from the executors."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.workspace import resolve_arrow_uri, resolve_hadoop_path


def write_files(files: DataFrame, root: str) -> int:
    """Write each row's binary ``content`` to its relative ``path`` under ``root``, and return the file count.

    Each file is written to a hidden temporary path and then renamed, so readers never see a partial
    file and task retries and reruns are idempotent. Files with unchanged content are not rewritten, so that
    incremental loaders do not treat them as new.
    """
    hadoop_fs, root_path = resolve_hadoop_path(files.sparkSession, root)
    hadoop_fs.mkdirs(root_path)
    root_uri = resolve_arrow_uri(files.sparkSession, root)

    def has_same_content(fs: FileSystem, path: str, content: pa.Buffer) -> bool:
        if fs.get_file_info(path).size != content.size:
            return False
        with fs.open_input_stream(path, compression=None) as stream:
            return stream.readall() == content.to_pybytes()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        created_dirs = set()
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if has_same_content(fs, f"{base_path}/{path}", content.as_buffer()):
                    continue
                directory, name = posixpath.split(f"{base_path}/{path}")
                if directory not in created_dirs:
                    fs.create_dir(directory)
                    created_dirs.add(directory)
                temp_path = f"{directory}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{directory}/{name}")
            yield pa.record_batch({"written": [len(batch)]})

    batch_counts = files.select("path", "content").mapInArrow(
        write_batches, "written bigint"
    )
    return batch_counts.agg(F.sum("written")).first()[0] or 0
