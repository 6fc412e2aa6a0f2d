"""Join documents with their binary labels to build training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedesk.llm.documents import document_key
from pricedesk.operators.skew import prepare_for_skew_join


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return (label, text) for a deterministic sample of at most ``max_labels`` ids from the (doc_id, label) table.

    The limit keeps the labels small enough to broadcast, which avoids shuffling the texts.
    """
    sampled_labels = (
        _resolve_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("label", "text")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[bytes, int]]:
    """Collect a deterministic sample of (text, label) pairs, limited by ``max_rows`` and ``max_bytes``.

    Texts are never truncated, and null texts are treated as empty. Sampling uses only keys and lengths, so texts
    outside the sample are neither shuffled nor collected.
    """
    sizes = docs.select(
        "doc_id",
        document_key(),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
    )
    labelled = sizes.join(
        prepare_for_skew_join(_resolve_labels(labels)), "doc_id"
    ).distinct()
    candidates = labelled.orderBy(F.xxhash64("document"), "document").limit(max_rows)
    label_by_key, remaining_bytes = {}, max_bytes
    for row in candidates.collect():
        if row.n_bytes <= remaining_bytes:
            label_by_key[row.document], remaining_bytes = (
                row.label,
                remaining_bytes - row.n_bytes,
            )
    keys = docs.sparkSession.createDataFrame(
        [(key,) for key in label_by_key], sizes.select("document").schema
    )
    texts = docs.select(document_key(), F.col("text").cast("binary")).join(
        F.broadcast(keys), "document"
    )
    text_by_key = {
        row.document: bytes(row.text or b"") for row in texts.distinct().collect()
    }
    return [(text_by_key[key], label) for key, label in label_by_key.items()]


def _resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one binary label per ``doc_id`` by majority vote. Ties resolve to 1."""
    majority = (F.avg("label") >= 0.5).cast("int").alias("label")
    return labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id").agg(majority)
