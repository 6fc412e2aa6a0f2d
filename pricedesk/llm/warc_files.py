"""Read and write standard WARC files. Each file is processed within a single task."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pricedesk.llm.warc import RECORD_END
from pricedesk.sinks.files import write_files

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*([0-9]+)")
_HTTP_BLOCK = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
_BYTES_PER_BATCH = 16 << 20


def write_warc_files(
    records: DataFrame, output_dir: str, file_bytes: int = 64 << 20
) -> int:
    """Write .warc.gz files of about ``file_bytes``, with one gzip member per ``record``, and return the file count.

    Records are sorted within each partition so that a retried task writes identical files.
    """

    def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(record.as_py(), 6, mtime=0)
            for batch in batches
            for record in batch["record"]
        )
        for file_index in count():
            content = bytearray()
            while len(content) < file_bytes and (member := next(members, None)):
                content += member
            if not content:
                return
            file_name = f"{TaskContext.get().partitionId():06}-{file_index:05}.warc.gz"
            yield pa.record_batch({"path": [file_name], "content": [bytes(content)]})

    sorted_records = records.select("record").sortWithinPartitions("record")
    return write_files(
        sorted_records.mapInArrow(build_files, "path string, content binary"),
        output_dir,
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (head, payload) records from plain or gzipped WARC files under 2 GB each. A corrupt file fails the job."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            records = _split_records(
                gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream,
                file_path,
            )
            while True:
                rows, batch_bytes = [], 0
                while batch_bytes < _BYTES_PER_BATCH and (
                    record := next(records, None)
                ):
                    rows.append(record)
                    batch_bytes += len(record["head"]) + len(record["payload"])
                if not rows:
                    break
                yield pa.RecordBatch.from_pylist(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, "head binary, payload binary")


def _split_records(stream: BinaryIO, file_path: object) -> Iterator[dict[str, bytes]]:
    while header := stream.readline():
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{file_path}: not a WARC header: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{file_path}: a record does not end where its length says"
            )
        http_header, separator, payload = (
            block.partition(RECORD_END)
            if _HTTP_BLOCK.search(header)
            else (b"", b"", block)
        )
        yield {"head": header + http_header + separator, "payload": payload}
