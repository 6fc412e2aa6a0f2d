"""Pack documents into training sequences with little padding and few splits.

Every document is split into full-window chunks and one shorter remainder. Only the histogram of chunk lengths is
passed to the planner (``packing_plan``). Each chunk is then positioned by its rank among chunks of the same length:
its rank within its partition, plus an offset from a table of per-partition counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.llm.arrays import (
    binary_array,
    slice_batches,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from pricedesk.llm.byte_tokens import ByteEncoder, ByteTokenizer
from pricedesk.llm.packing_plan import Slot, plan_slots
from pricedesk.workspace import materialize

# Token ids are stored in the format trainers read: little-endian unsigned 32-bit integers.
_ID_BYTES = 4
_ID_TYPE = "<u4"

EncodedBatches = Iterator[tuple[pa.Array, pa.ListArray]]


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequences of at most ``window`` tokens, with ``end_id`` as the end-of-document and padding token.

    The least-squares solver considers combinations of up to ``depth`` chunks. There are about window² / 12 of them at
    depth 3, so use 2 for windows above a few thousand tokens. Every sequence except the last is at most
    ``max_padding`` tokens short of the window.
    """

    window: int = 1024
    end_id: int = 0
    depth: int = 3
    max_padding: int = 8

    def __post_init__(self) -> None:
        if self.window < 1 or self.depth < 1 or self.max_padding < 0:
            raise ValueError(
                f"window and depth must be positive, and max_padding not negative: {self}"
            )


def pack_texts(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Encode each full ``text`` with a byte-level tokenizer and pack it as in ``pack_ids``. Nulls count as empty."""
    tokenizer = ByteTokenizer.from_file(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> EncodedBatches:
        encoder = ByteEncoder(tokenizer)
        return (
            (batch["doc_id"], encoder.encode(batch["text"]))
            for batch in slice_batches(batches, 2 << 20)
        )

    return _pack(docs.select("doc_id", "text"), encode, config)


def pack_ids(docs: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Append the end token to each row's ``token_ids``, split them into chunks and assign each chunk to a sequence.

    Each chunk has its ``doc_id``, the document's token count ``doc_tokens``, its ``start`` within the document, its
    ``length`` and ``ids`` (as bytes), and its ``sequence_id`` and ``offset``. Sequence ids and offsets are zero-based
    and contiguous. Which chunks share a sequence depends on the input partitioning, but is stable across retries.

    Every row is treated as a document, including duplicates and rows with a null id. Null and empty lists produce only
    the end token, and null elements are skipped. A long document produces multiple chunks, and empty input produces
    none. Other columns are ignored.
    """

    def extract_token_ids(batches: Iterator[pa.RecordBatch]) -> EncodedBatches:
        return ((batch["doc_id"], batch["token_ids"]) for batch in batches)

    token_ids = F.coalesce(F.array_compact("token_ids"), F.array()).alias("token_ids")
    return _pack(docs.select("doc_id", token_ids), extract_token_ids, config)


def build_sequences(
    chunks: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``piece_lengths`` for attention masks and padded ``ids``.

    Sequences are padded to the window size, unless their length is a power of two.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    size = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(config.window)
        .cast("int")
    )
    padded = F.rpad(
        ids, size * _ID_BYTES, F.lit(config.end_id.to_bytes(_ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("piece_lengths"),
        padded.alias("ids"),
    )


def _pack(
    docs: DataFrame,
    encode: Callable[[Iterator[pa.RecordBatch]], EncodedBatches],
    config: PackingConfig,
) -> DataFrame:
    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id_type}, doc_tokens long, start long, length long, ids binary, rank_in_block long"
    split_docs = docs.mapInArrow(
        lambda batches: _split_documents(encode(batches), config), schema
    )
    chunks = materialize(split_docs.withColumn("block", F.spark_partition_id()))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("block"))
    counts = materialize(
        chunks.groupBy("length", "block")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    histogram = np.zeros(config.window + 1, np.int64)
    for length, count in counts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    plan = np.array(plan_slots(histogram, config.depth, config.max_padding), np.int64)
    slots = docs.sparkSession.createDataFrame(
        pa.table(list(plan.reshape(-1, len(Slot._fields)).T), Slot._fields)
    )

    rank = F.col("before") + F.col("rank_in_block")
    positioned = (
        chunks.join(counts, ["length", "block"])
        .join(F.broadcast(slots), "length")
        .filter((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .withColumn("nth", rank - F.col("first_rank"))
        .withColumn(
            "position",
            F.expr("position + nth div together * stride + nth % together * length"),
        )
    )
    return _assign_sequences(positioned, config.window)


def _split_documents(
    encoded_batches: EncodedBatches, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Split a partition's documents into chunks, ranking each among the partition's chunks of the same length."""
    running_counts = np.zeros(config.window + 1, np.int64)
    for doc_ids, token_lists in encoded_batches:
        doc_tokens = token_lists.value_lengths().to_numpy().astype(np.int64) + 1
        ids = np.insert(
            token_lists.flatten().to_numpy().astype(_ID_TYPE),
            np.cumsum(doc_tokens - 1),
            config.end_id,
        )
        n_chunks = -(-doc_tokens // config.window)
        doc_idx = parent_indices(lengths_to_offsets(n_chunks))
        start = concat_ranges(np.zeros_like(n_chunks), n_chunks) * config.window
        length = np.minimum(doc_tokens[doc_idx] - start, config.window)
        counts = np.bincount(length, minlength=len(running_counts))
        rank = np.empty_like(length)
        rank[np.argsort(length, kind="stable")] = concat_ranges(running_counts, counts)
        running_counts += counts
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "doc_tokens": doc_tokens[doc_idx],
            "start": start,
            "length": length,
        }
        columns |= {
            "ids": binary_array(ids, _ID_BYTES * lengths_to_offsets(length)),
            "rank_in_block": rank,
        }
        yield pa.record_batch(columns)


def _assign_sequences(chunks: DataFrame, window: int) -> DataFrame:
    """Convert global token positions to sequence ids and offsets, splitting chunks that cross a window boundary."""
    length = F.col("length")
    offset = F.col("position") % window
    head_size = F.least(length, window - offset)

    def make_part(part_start: Column, size: Column) -> Column:
        return F.when(
            size > 0,
            F.struct(part_start.cast("long").alias("skipped"), size.alias("size")),
        )

    parts = F.inline(
        F.array_compact(
            F.array(
                make_part(F.lit(0), head_size), make_part(head_size, length - head_size)
            )
        )
    )
    part_start, size = F.col("skipped"), F.col("size")
    return chunks.select("*", parts).select(
        "doc_id",
        "doc_tokens",
        (F.col("start") + part_start).alias("start"),
        size.alias("length"),
        F.substring("ids", part_start * _ID_BYTES + 1, size * _ID_BYTES).alias("ids"),
        F.expr(f"(position + skipped) div {window}").alias("sequence_id"),
        ((offset + part_start) % window).alias("offset"),
    )
