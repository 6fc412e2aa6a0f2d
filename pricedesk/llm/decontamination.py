"""Detect benchmark contamination in a corpus using a set similarity join with prefix filtering.

Benchmark items are split into sliding windows, each represented by its shingles and their positions. A document span
that contains ``needed`` of a window's n shingles must contain at least one of any n - needed + 1 of them. Shingles
are therefore sorted by corpus frequency, and only that prefix of the rarest ones is joined with the documents.
Length and position filters prune the candidates, and the rest are verified against the actual words.

Documents are scanned twice and never shuffled. A fixed-size Bloom filter drops their irrelevant shingles map-side;
the benchmark itself is one side of a join and can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.llm.arrays import (
    slice_batches,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from pricedesk.llm.documents import join_results, document_key
from pricedesk.llm.shingles import hash_shingles, hash_words, split_words
from pricedesk.operators.skew import prepare_for_skew_join, adaptive_salted_join
from pricedesk.workspace import Store, materialize, scratch_tables

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Each key sets four bits in one 64-bit Bloom filter cell. These shifts extract the bit indices from the key.
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark text against documents.

    Items are split into sliding windows of ``window_words`` words; a shorter item is one window. A window matches
    a span of equal length if at least a ``containment`` fraction of its shingles appear at the same positions, so 1
    requires an exact match. The Bloom filter is effective up to about ``filter_cells`` benchmark words; beyond that
    the job shuffles more data, but the result is the same.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    filter_cells: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "need 1 <= shingle_words <= window_words and 0 < containment <= 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find matches against the (item_id, text) benchmark for each (doc_id, text) row.

    Returns document, doc_id, n_words, hit_words (sorted zero-based positions of the words in any match) and
    item_ids (sorted ids of the matched items). Words are runs of letters, digits and non-ASCII characters, with
    A-Z lowercased. Texts are never truncated; null and empty texts have no words and match nothing.
    Duplicate documents each get a row, duplicate items count once, and an item with a null id produces hits but is
    omitted from item_ids. Other columns are ignored. An empty benchmark produces no hits, and an empty ``docs``
    returns no rows.
    """
    with scratch_tables(docs.sparkSession) as store:
        return materialize(_compute_contamination(docs, benchmark, config, store))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, preserving all columns and duplicates."""
    with scratch_tables(docs.sparkSession) as store:
        contaminated = _compute_contamination(docs, benchmark, config, store).filter(
            F.size("hit_words") > 0
        )
        return join_results(
            docs, materialize(contaminated.select("document").distinct()), "left_anti"
        )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, store: Store
) -> DataFrame:
    texts = docs.select(document_key(), "text")
    windows = store(_build_benchmark_windows(benchmark, config))
    widths = [row.width for row in windows.select("width").distinct().collect()]
    shingles = store(
        windows.drop("item_id")
        .distinct()
        .select("words", "width", F.posexplode("shingles").alias("at", "shingle"))
    )
    count_fn = partial(
        _count_shingles, bloom=_build_bloom_filter(shingles, config), widths=widths
    )
    prefixes = store(
        _select_prefix_shingles(
            shingles,
            texts.select("text").mapInArrow(count_fn, "shingle long, count long"),
            config,
        )
    )

    probe_fn = partial(
        _generate_probes,
        bloom=_build_bloom_filter(prefixes, config),
        widths=widths,
        reach=config.window_words,
    )
    probe_schema = "n_words long, position long, shingle long, context_start long, context array<binary>"
    scanned = store(
        texts.mapInArrow(
            probe_fn, f"{texts.select('document').schema.toDDL()}, {probe_schema}"
        )
    )
    matches = _find_verified_matches(
        scanned.filter("position is not null"), prefixes, store
    )

    positions = F.explode(
        F.sequence("start", F.col("start") + F.size("words") - 1)
    ).alias("place")
    hits = (
        matches.select("document", positions)
        .groupBy("document")
        .agg(F.collect_set("place").alias("hit_words"))
    )
    matched_items = (
        matches.select("document", "words")
        .distinct()
        .join(windows.select("words", "item_id"), "words")
        .groupBy("document")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    array_columns = (
        F.sort_array(F.coalesce(name, F.array())).alias(name)
        for name in ("hit_words", "item_ids")
    )
    return (
        scanned.filter("position is null")
        .join(
            prepare_for_skew_join(hits.join(matched_items, "document")),
            "document",
            "left",
        )
        .select("document", "document.doc_id", "n_words", *array_columns)
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's distinct windows with their words, shingles and shingle ``width`` in words."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], SEPARATORS)
            shingles = hash_shingles(
                hash_words(words.values), words.offsets.to_numpy(), config.shingle_words
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": words,
                    "shingles": list_array(*shingles),
                }
            )

    schema = f"{benchmark.select('item_id').schema.toDDL()}, words array<binary>, shingles array<long>"
    items = (
        benchmark.select("item_id", "text")
        .mapInArrow(shingle_batches, schema)
        .filter(F.size("words") > 0)
    )
    window_size = F.least(F.size("words"), F.lit(config.window_words))
    width = F.least(window_size, F.lit(config.shingle_words))
    return (
        items.withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size("words") - window_size + 1))
        )
        .select(
            "item_id",
            F.slice("words", "first", window_size).alias("words"),
            F.slice("shingles", "first", window_size - width + 1).alias("shingles"),
            width.alias("width"),
        )
        .distinct()
    )


def _select_prefix_shingles(
    shingles: DataFrame, counts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select each window's rarest shingles, one of which any match must contain. Drop those absent from the corpus."""
    containment = Fraction(str(config.containment))
    n_shingles = F.size("words") - F.col("width") + 1
    frequencies = counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    rank = F.row_number().over(
        Window.partitionBy("words").orderBy(F.asc_nulls_first("frequency"), "at")
    )
    return (
        shingles.join(prepare_for_skew_join(frequencies), "shingle", "left")
        .withColumns(
            {
                "needed": F.ceil(
                    n_shingles * containment.numerator / containment.denominator
                ),
                "rank": rank,
            }
        )
        .filter(
            (F.col("rank") <= n_shingles - F.col("needed") + 1)
            & F.col("frequency").isNotNull()
        )
        .select("shingle", "words", "width", "at", "needed")
    )


def _find_verified_matches(
    probes: DataFrame, prefixes: DataFrame, store: Store
) -> DataFrame:
    """Return (document, words, start) for each verified window match."""
    window_size = F.size("words")
    start = F.col("start")
    width = F.col("width")
    context_offset = (start - F.col("context_start")).cast("int")

    def shingle_matches(position: Column) -> Column:
        return F.slice("words", position, width) == F.slice(
            "context", context_offset + position, width
        )

    long_enough = F.col("n_words") >= window_size
    in_bounds = (start >= 0) & (start + window_size <= F.col("n_words"))
    is_match = F.size(
        F.filter(F.sequence(F.lit(1), window_size - width + 1), shingle_matches)
    ) >= F.col("needed")
    return (
        adaptive_salted_join(probes, prefixes, "shingle", store=store)
        .withColumn("start", F.col("position") - F.col("at"))
        .filter(F.when(long_enough & in_bounds, is_match))
        .select("document", "words", "start")
    )


def _build_bloom_filter(shingles: DataFrame, config: MatchConfig) -> Broadcast:
    """Build and broadcast a Bloom filter over the shingles, with a fixed size of ``filter_cells`` cells."""
    bits = reduce(
        Column.bitwiseOR,
        (
            F.expr(f"shiftleft(1L, int(shingle >> {shift} & 63))")
            for shift in _BIT_SHIFTS
        ),
    )
    cell = F.pmod("shingle", F.lit(config.filter_cells)).alias("cell")
    nonzero_cells = shingles.groupBy(cell).agg(F.bit_or(bits).alias("bits")).toArrow()
    cells = np.zeros(config.filter_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(cells)


def _filter_shingles(
    words: pa.ListArray, cells: np.ndarray, widths: list[int]
) -> np.ndarray:
    """Return the row index, word position and hash of each shingle of the given widths that passes the Bloom filter."""
    word_hashes = hash_words(words.values)
    results = [np.empty((3, 0), np.int64)]
    for width in widths:
        hashes, offsets = hash_shingles(word_hashes, words.offsets.to_numpy(), width)
        bits = cells[hashes % len(cells)]
        candidates = np.flatnonzero(bits)
        for shift in _BIT_SHIFTS:
            candidates = candidates[
                bits[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        rows = np.searchsorted(offsets, candidates, "right") - 1
        results.append(np.stack([rows, candidates - offsets[rows], hashes[candidates]]))
    return np.concatenate(results, axis=1)


def _count_shingles(
    batches: Iterator[pa.RecordBatch], bloom: Broadcast, widths: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        _, _, hashes = _filter_shingles(
            split_words(batch["text"], SEPARATORS), bloom.value, widths
        )
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), names=["shingle", "count"]
        )


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    bloom: Broadcast,
    widths: list[int],
    reach: int,
    rows_per_batch: int = 50_000,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document with a null position, plus one per candidate prefix shingle with its context words."""
    names = ["document", "n_words", "position", "shingle", "context_start", "context"]
    for batch in slice_batches(batches):
        words = split_words(batch["text"], SEPARATORS)
        offsets = words.offsets.to_numpy().astype(np.int64)
        n_words = np.diff(offsets)
        null_columns = [
            pa.nulls(len(batch), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.int64(), words.type)
        ]
        yield pa.record_batch([batch["document"], n_words, *null_columns], names=names)

        candidates = _filter_shingles(words, bloom.value, widths)
        for batch_start in range(0, candidates.shape[1], rows_per_batch):
            rows, positions, hashes = candidates[
                :, batch_start : batch_start + rows_per_batch
            ]
            starts = np.maximum(positions - reach + 1, 0)
            lengths = np.minimum(positions + reach, n_words[rows]) - starts
            context = list_array(
                words.values.take(concat_ranges(offsets[rows] + starts, lengths)),
                lengths_to_offsets(lengths),
            )
            columns = [
                batch["document"].take(rows),
                n_words[rows],
                positions,
                hashes,
                starts,
                context,
            ]
            yield pa.record_batch(columns, names=names)
