"""Exact substring deduplication with a distributed suffix array, keeping the first occurrence in the corpus.

A *window* is the first ``min_bytes`` of a suffix. The suffix array is bucketed by anchor and anchor offset (see
``anchors``), so identical windows share a bucket. Each task sorts its buckets with ``suffix_sort`` and emits the
first occurrence of each window; all others are duplicates. Hashes are only used for partitioning windows. Equality
is checked on their bytes.

Four optimizations limit shuffle size and skew. Exact duplicate texts are detected by SHA-256 and removed without
being segmented. Windows are shuffled in text segments (the ``piece`` column), a few dozen at a time, and only if
their anchor occurs more than once. Identical segments are deduplicated to the earliest, since only it can contain
a first occurrence. Buckets that are still skewed, such as at the boundary of a very common passage, are split by
hashing progressively more of their windows' bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedesk.functions.columns import let
from pricedesk.llm.anchors import split_segments
from pricedesk.llm.arrays import (
    binary_array,
    byte_view,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from pricedesk.llm.documents import join_results, document_key
from pricedesk.llm.suffix_sort import KEY_BYTES, sort_suffixes
from pricedesk.operators.skew import adaptive_salted_join
from pricedesk.workspace import (
    Store,
    materialize,
    release_shuffle_files,
    scratch_tables,
)

# Skewed buckets are split into bands of this many windows, then into single windows if needed.
_BAND_WIDTHS = (8, 1)
_SEGMENTS_PER_BATCH = 20_000


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, max_bucket_size: int = 1024
) -> DataFrame:
    """Return (document, removed) for the (doc_id, text) rows that contain duplicate spans.

    ``removed`` lists the maximal (start, end) UTF-8 byte ranges covered by a substring of ``min_bytes`` that also
    starts earlier, either in the same document or in one that sorts first by ``document_key``. Substrings never
    cross documents, may overlap, and are matched against the original input. Rows with the same id and text count
    as one document, not as duplicates of each other. Null text is treated as empty, text is never truncated, and
    empty input gives empty output.

    Buckets with more than ``max_bucket_size`` distinct segments are split, which does not affect the result.
    """
    if min_bytes < KEY_BYTES:
        raise ValueError(f"min_bytes must be at least {KEY_BYTES}")
    spark = docs.sparkSession
    texts = docs.filter(F.octet_length("text") >= min_bytes).select(
        document_key(), "text"
    )
    run_schema = (
        f"{texts.select('document').schema.toDDL()}, start long, n_windows long"
    )
    with scratch_tables(spark) as store:
        flagged_docs = store(_flag_exact_duplicates(texts, store))
        originals = flagged_docs.filter("not is_copy").select(
            "document", "document.text_hash"
        )
        by_text = _find_shared_anchors(texts, min_bytes, store).groupBy("text_hash")
        anchors = by_text.agg(F.collect_set("anchor").alias("anchors"))
        shared_anchors = store(anchors.join(originals, "text_hash").drop("text_hash"))
        release_shuffle_files(spark)
        candidates = store(
            texts.join(shared_anchors, "document").mapInArrow(
                partial(_extract_candidate_segments, window=min_bytes),
                f"{run_schema}, shift long, bucket long, piece binary",
            )
        )
        release_shuffle_files(spark)
        first_occurrences = (
            _balance_buckets(
                candidates.filter("piece is not null"),
                min_bytes,
                max_bucket_size,
                store,
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket", "document", "start")
            .mapInArrow(partial(_find_first_occurrences, window=min_bytes), run_schema)
        )
        partial_duplicates = _compute_duplicate_spans(
            candidates.filter("bucket is null").select(first_occurrences.columns),
            first_occurrences,
            min_bytes,
        )
        full_span = F.array(_span(F.lit(0).cast("long"), F.col("n_bytes")))
        spans = materialize(
            partial_duplicates.union(
                flagged_docs.filter("is_copy").select("document", full_span)
            )
        )
    release_shuffle_files(spark)
    return spans


def mark_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, max_bucket_size: int = 1024
) -> DataFrame:
    """Add the non-null columns ``removed`` (see ``find_repeated_spans``) and ``kept`` (the remaining bytes).

    Other columns are kept unless they share an output name.
    """
    marked = join_results(docs, find_repeated_spans(docs, min_bytes, max_bucket_size))
    retained_bytes = _remove_spans(
        F.col("text"), F.col("removed"), whole_characters=False
    )
    return marked.withColumns(
        {
            "kept": F.coalesce(retained_bytes, F.lit(b"")),
            "removed": F.coalesce("removed", F.array()),
        }
    )


def drop_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each text, including partially covered characters.

    Null text stays null, fully duplicated text becomes empty, and all rows and other columns are preserved.
    """
    keyed = docs.select(F.struct("*").alias("original"), document_key())
    text = _remove_spans(
        F.col("original.text"), F.col("removed"), whole_characters=True
    ).cast("string")
    return (
        keyed.join(find_repeated_spans(docs, min_bytes), "document", "left")
        .select(F.col("original").withField("text", text).alias("changed"))
        .select("changed.*")
    )


def _flag_exact_duplicates(texts: DataFrame, store: Store) -> DataFrame:
    """Return (document, n_bytes, is_copy), flagging documents whose text matches an earlier document."""
    digest = F.unhex(F.sha2("text", 256))
    n_bytes = F.octet_length("text").cast("long")
    digests = store(
        texts.select("document", digest.alias("digest"), n_bytes.alias("n_bytes"))
    )
    first_docs = digests.groupBy("digest").agg(F.min("document").alias("first"))
    joined = adaptive_salted_join(digests, first_docs, "digest", store=store)
    return joined.selectExpr(
        "document", "n_bytes", "document != first as is_copy"
    ).distinct()


def _find_shared_anchors(texts: DataFrame, window: int, store: Store) -> DataFrame:
    """Return (text_hash, anchor) for anchors that occur in more than one segment in the corpus.

    The anchor counts are reused to identify hot keys for the salted join.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 20):
            segments = split_segments(*byte_view(batch["text"]), window)
            segments = segments.take(np.argsort(segments.anchor, kind="stable"))
            boundaries = run_offsets(segments.anchor, segments.row)
            first_segments = segments.take(boundaries[:-1])
            columns = {
                "text_hash": batch["text_hash"].take(first_segments.row),
                "anchor": first_segments.anchor,
                "count": np.diff(boundaries),
            }
            yield pa.record_batch(columns)

    hashed = texts.select("document.text_hash", "text")
    anchors = hashed.mapInArrow(
        count_anchors, "text_hash long, anchor long, count long"
    )
    counts = store(
        anchors.groupBy("anchor").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    return adaptive_salted_join(
        anchors.drop("count"),
        counts.select("anchor"),
        "anchor",
        store=store,
        counts=counts,
    )


def _extract_candidate_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit runs of windows with a shared anchor (null bucket), then the earliest copy of each of their segments."""
    names = ["document", "start", "n_windows", "shift", "bucket", "piece"]
    for batch in slice_batches(batches, 1 << 20):
        keys = pa.RecordBatch.from_struct_array(batch["document"])
        batch = batch.take(
            pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
        )
        data, offsets = byte_view(batch["text"])
        candidates = split_segments(data, offsets, window)
        candidates = candidates.take(
            np.array(pc.is_in(candidates.anchor, batch["anchors"].flatten()), bool)
        )

        window_offsets = lengths_to_offsets(candidates.n_windows)
        boundaries = run_offsets(candidates.row, candidates.start - window_offsets[:-1])
        runs = candidates.take(boundaries[:-1])
        position_cols = [
            batch["document"].take(runs.row),
            runs.start - offsets[runs.row],
            np.diff(window_offsets[boundaries]),
        ]
        null_cols = [
            pa.nulls(len(runs.row), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.binary())
        ]
        yield pa.record_batch([*position_cols, *null_cols], names=names)

        for begin in range(0, len(candidates.row), _SEGMENTS_PER_BATCH):
            segments = candidates.take(slice(begin, begin + _SEGMENTS_PER_BATCH))
            lengths = segments.n_windows + window - 1
            content = binary_array(
                data[concat_ranges(segments.start, lengths)],
                lengths_to_offsets(lengths),
            ).dictionary_encode()
            segments = segments.take(np.unique(content.indices, return_index=True)[1])
            position_cols = [
                batch["document"].take(segments.row),
                segments.start - offsets[segments.row],
                segments.n_windows,
            ]
            yield pa.record_batch(
                [*position_cols, segments.shift, segments.anchor, content.dictionary],
                names=names,
            )


def _balance_buckets(
    segments: DataFrame, window: int, max_bucket_size: int, store: Store
) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and split buckets larger than ``max_bucket_size``."""
    balanced_dfs = []
    for width in _BAND_WIDTHS:
        segments = store(_deduplicate_segments(segments))
        skewed_buckets = store(
            segments.groupBy("bucket")
            .count()
            .filter(F.col("count") > max_bucket_size)
            .select("bucket")
        )
        if skewed_buckets.isEmpty():
            return reduce(DataFrame.unionByName, balanced_dfs, segments)
        balanced_dfs.append(segments.join(skewed_buckets, "bucket", "left_anti"))
        segments = _split_into_bands(
            segments.join(skewed_buckets, "bucket", "left_semi"), window, width
        )
    return reduce(DataFrame.unionByName, balanced_dfs, _deduplicate_segments(segments))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    dedup_keys = ["bucket", "shift", "n_windows", "piece"]
    earliest = F.min(F.struct("document", "start")).alias("place")
    return segments.groupBy(*dedup_keys).agg(earliest).select(*dedup_keys, "place.*")


def _split_into_bands(segments: DataFrame, window: int, width: int) -> DataFrame:
    """Split segments where the anchor's offset within the window crosses a multiple of ``width``.

    The new bucket key is a hash of the band's offset and the bytes shared by all of its windows.
    """
    shift = F.col("shift")
    band_start = F.col("band") * width
    last_shift = shift - F.col("n_windows") + 1
    new_shift = F.least(shift, band_start + width - 1)
    n_windows = new_shift - F.greatest(last_shift, band_start) + 1
    shared_bytes = F.substring("piece", shift - band_start + 1, window - width + 1)
    return segments.withColumn(
        "band",
        F.explode(F.sequence(F.floor(last_shift / width), F.floor(shift / width))),
    ).select(
        "document",
        (F.col("start") + shift - new_shift).alias("start"),
        n_windows.alias("n_windows"),
        new_shift.alias("shift"),
        F.xxhash64(band_start, shared_bytes).alias("bucket"),
        F.substring("piece", shift - new_shift + 1, n_windows + window - 1).alias(
            "piece"
        ),
    )


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit runs of first-occurrence windows. Input segments must be sorted by bucket and corpus position."""
    for batch in rebatch_by_key(batches, "bucket"):
        data, offsets = byte_view(batch["piece"])
        start, n_windows, shift = (
            batch[name].to_numpy() for name in ("start", "n_windows", "shift")
        )
        sizes = np.diff(run_offsets(batch["bucket"].to_numpy()))
        bucket = np.repeat(np.arange(len(sizes)), sizes)

        # Identical windows have the same anchor offset, so windows within one segment are all distinct.
        candidates = np.flatnonzero(sizes[bucket] > 1)
        suffixes = concat_ranges(offsets[candidates], n_windows[candidates])
        segment_idx = np.repeat(candidates, n_windows[candidates])
        key = (
            bucket[segment_idx] * window
            + shift[segment_idx]
            - (suffixes - offsets[segment_idx])
        )
        key_order = np.argsort(key, kind="stable")
        sorted_suffixes, is_duplicate = sort_suffixes(
            data.tobytes(), suffixes[key_order], run_offsets(key[key_order]), window
        )

        duplicate_starts = sorted_suffixes[is_duplicate]
        boundaries = np.sort(
            np.concatenate(
                [
                    offsets[:-1],
                    offsets[:-1] + n_windows,
                    duplicate_starts,
                    duplicate_starts + 1,
                ]
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        starts = starts[lengths > 0]
        lengths = lengths[lengths > 0]
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        columns = [
            batch["document"].take(segment_idx),
            start[segment_idx] + starts - offsets[segment_idx],
            lengths,
        ]
        yield pa.record_batch(columns, names=["document", "start", "n_windows"])


def _compute_duplicate_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Return the byte spans covered by candidate windows that are not first occurrences.

    First-occurrence runs are disjoint and nested in candidate runs, so pairing their sorted boundaries gives the rest.
    """
    runs = candidates.withColumn("is_first", F.lit(False)).unionByName(
        first_occurrences.withColumn("is_first", F.lit(True))
    )
    run = F.struct(
        "is_first", F.array("start", F.col("start") + F.col("n_windows")).alias("edges")
    )
    boundaries = F.col("edges")
    covered = F.col("covered")
    starts = F.filter(boundaries, lambda _, i: i % 2 == 0)
    ends = F.filter(boundaries, lambda _, i: i % 2 == 1)
    duplicate_spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.when(start < end, _span(start, end + window - 1)),
    )
    opening_spans = F.filter(
        covered, lambda span, i: (i == 0) | (span.start > F.get(covered, i - 1).end)
    )
    closing_spans = F.filter(
        covered,
        lambda span, i: (i == F.size(covered) - 1)
        | (span.end < F.get(covered, i + 1).start),
    )
    return (
        runs.groupBy("document")
        .agg(F.sort_array(F.flatten(F.collect_set(run)["edges"])).alias("edges"))
        .select("document", F.array_compact(duplicate_spans).alias("covered"))
        .filter(F.size(covered) > 0)
        .select(
            "document",
            F.zip_with(opening_spans["start"], closing_spans["end"], _span).alias(
                "removed"
            ),
        )
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _remove_spans(text: Column, removed: Column, whole_characters: bool) -> Column:
    """Return the bytes outside the removed spans, sliced in the JVM and joined in one step for any number of spans."""

    def join_retained_bytes(raw: Column) -> Column:
        def align_to_char_boundary(offset: Column, direction: int) -> Column:
            """Return the nearest offset in ``direction`` that does not point at a UTF-8 continuation byte."""
            candidates = [
                offset + direction * distance
                for distance in range(4 if whole_characters else 0)
            ]
            boundaries = (
                F.when(
                    ~F.substring(raw, pos + 1, 1).between(
                        F.lit(b"\x80"), F.lit(b"\xbf")
                    ),
                    pos,
                )
                for pos in candidates
            )
            return F.coalesce(*boundaries, offset)

        starts = F.array_prepend(
            F.transform(
                removed["end"], lambda offset: align_to_char_boundary(offset, 1)
            ),
            0,
        )
        ends = F.array_append(
            F.transform(
                removed["start"], lambda offset: align_to_char_boundary(offset, -1)
            ),
            F.length(raw),
        )
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(raw, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "")

    return (
        F.when(removed.isNull(), text)
        .otherwise(let(text.cast("binary"), join_retained_bytes))
        .cast("binary")
    )
