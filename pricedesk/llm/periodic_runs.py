"""Find and collapse periodic runs: spans of text in which a sequence of words repeats consecutively.

Each document is exploded into overlapping tiles for every octave of periods (see ``run_tiles``). The tiles are
distributed across tasks and processed independently. Their fragments are then grouped by document and period, and
adjacent or overlapping fragments are merged into complete runs. Words are compared exactly, never by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions.columns import let
from pricedesk.llm.arrays import (
    binary_array,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
)
from pricedesk.llm.documents import join_results, document_key
from pricedesk.llm.run_tiles import (
    PeriodicityConfig,
    find_tile_fragments,
    iter_tiles_by_octave,
)
from pricedesk.workspace import materialize

# Matches any sequence of ASCII whitespace other than a single space.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
_SLICE_BYTES = 1 << 20


def find_runs(
    docs: DataFrame, periodicity: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Return one row per run in each full ``text``: ``doc_id``, plus ``start``, ``length`` and ``period`` in words.

    Words are split on ASCII whitespace, zero-indexed and case-sensitive. Each run is maximal and reported with its
    smallest period; runs may overlap or be nested. Null texts, empty texts and empty input produce no rows.
    Duplicate rows count once, and other columns are ignored.
    """
    return _compute_runs(docs, periodicity).select(
        "document.doc_id", "start", "length", "period"
    )


def collapse_runs(
    docs: DataFrame, periodicity: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Add ``runs`` (see ``find_runs``), sorted by start and period, and the ``collapsed`` text.

    Collapsing drops each run's words after its first period and joins the rest with single spaces. Null and blank
    texts collapse to ''. All rows are preserved, including duplicates and null ids; empty input gives empty output.
    Other columns are kept unless they share an output name. Only rows with a tile are materialized and shuffled.
    """
    docs = docs.drop("runs", "collapsed")
    has_tile = _has_tile(periodicity)
    candidates = materialize(docs.filter(has_tile))
    start = F.col("start")
    period = F.col("period")
    end = F.col("start") + F.col("length")
    preceding_window = (
        Window.partitionBy("document")
        .orderBy(start + period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = _compute_runs(candidates, periodicity).withColumn(
        "dropped_to", F.coalesce(F.max(end).over(preceding_window), F.lit(0))
    )
    gap = F.when(
        F.col("dropped_to") < start + period, _span(F.col("dropped_to"), start + period)
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    runs_by_doc = runs.groupBy("document").agg(
        F.struct(
            F.sort_array(F.collect_list(gap)).alias("gaps"), F.max(end).alias("tail")
        ).alias("collapsed"),
        sorted_runs.alias("runs"),
    )
    # The runs table grows with the corpus, so use a sort-merge join even when it is small enough to broadcast.
    joined = join_results(candidates, runs_by_doc.hint("merge")).unionByName(
        docs.filter(~has_tile), allowMissingColumns=True
    )
    collapsed = _extract_retained_words(F.col("text"), F.col("collapsed"))
    return joined.withColumns(
        {"runs": F.coalesce("runs", F.array()), "collapsed": collapsed}
    )


def normalize_ascii_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace to single spaces and trim the result. Null becomes an empty string."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _IRREGULAR_SPACE, " "))


def _compute_runs(docs: DataFrame, periodicity: PeriodicityConfig) -> DataFrame:
    keyed = docs.select(document_key(), "text")
    key_ddl = f"document {keyed.schema['document'].dataType.simpleString()}"
    tiles = keyed.mapInArrow(
        partial(_explode_tiles, periodicity=periodicity),
        f"{key_ddl}, octave int, begin long, boundary long, words binary",
    )
    shuffled_tiles = tiles.dropDuplicates(["document", "octave", "boundary"])
    fragments = shuffled_tiles.mapInArrow(
        partial(_find_run_fragments, periodicity=periodicity),
        f"{key_ddl}, period long, begin long, end long",
    )

    period_window = Window.partitionBy("document", "period").orderBy("begin", "end")
    merged_runs = (
        fragments.withColumn("apart", F.col("begin") > F.lag("end").over(period_window))
        .withColumn("run", F.count_if("apart").over(period_window))
        .groupBy("document", "period", "run")
        .agg(
            F.min("begin").alias("start"),
            (F.max("end") - F.min("begin") + F.col("period")).alias("length"),
        )
    )
    min_length = F.greatest(
        F.lit(periodicity.min_length), F.col("period") * periodicity.min_exponent
    )
    return merged_runs.filter(F.col("length") >= min_length).drop("run")


def _has_tile(periodicity: PeriodicityConfig) -> Column:
    @F.arrow_udf("boolean")
    def has_tile(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, _SLICE_BYTES):
            mask = np.zeros(len(texts), bool)
            for _, (text_idx, *_) in iter_tiles_by_octave(
                *_encode_words(texts), periodicity
            ):
                mask[text_idx] = True
            yield pa.array(mask)

    return has_tile("text")


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return dictionary-encoded word ids and per-text offsets. The ids are only valid within this batch."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.dictionary_encode().indices.to_numpy()[non_empty],
        lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def _explode_tiles(
    batches: Iterator[pa.RecordBatch], periodicity: PeriodicityConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per tile, with its word ids."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        word_ids, offsets = _encode_words(batch["text"])
        for octave, (text_idx, begin, boundary, end) in iter_tiles_by_octave(
            word_ids, offsets, periodicity
        ):
            yield pa.record_batch(
                {
                    "document": batch["document"].take(text_idx),
                    "octave": np.full(len(text_idx), octave, np.int32),
                    "begin": begin - offsets[text_idx],
                    "boundary": boundary - offsets[text_idx],
                    "words": binary_array(
                        word_ids[concat_ranges(begin, end - begin)],
                        word_ids.itemsize * lengths_to_offsets(end - begin),
                    ),
                }
            )


def _find_run_fragments(
    batches: Iterator[pa.RecordBatch], periodicity: PeriodicityConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one row per fragment: a range within a tile where words one period apart match."""
    for batch in batches:
        records = []
        columns = (
            batch[name].to_pylist() for name in ("octave", "begin", "boundary", "words")
        )
        for row, (octave, tile_start, boundary, packed) in enumerate(zip(*columns)):
            word_ids = np.frombuffer(packed, np.int32).tolist()
            fragments = find_tile_fragments(
                word_ids, boundary - tile_start, octave, periodicity.spacing(octave)
            )
            records += [
                (row, period, tile_start + begin, tile_start + end)
                for period, begin, end in fragments
            ]
        rows, period, begin, end = np.array(records, np.int64).reshape(-1, 4).T
        yield pa.record_batch(
            {
                "document": batch["document"].take(rows),
                "period": period,
                "begin": begin,
                "end": end,
            }
        )


def _extract_retained_words(text: Column, retained: Column) -> Column:
    """Keep the words in the ``gaps`` between dropped spans and from ``tail`` on, or all words if there are no runs."""

    def join_retained_words(words: Column) -> Column:
        spans = F.array_append(
            retained.gaps, _span(retained["tail"], F.size(words).cast("long"))
        )
        slices = F.transform(
            spans, lambda span: F.slice(words, span.begin + 1, span.end - span.begin)
        )
        return F.array_join(F.flatten(slices), " ")

    normalized = normalize_ascii_whitespace(text)
    return F.when(retained.isNull(), normalized).otherwise(
        let(F.split(normalized, " "), join_retained_words)
    )


def _span(begin: Column, end: Column) -> Column:
    return F.struct(begin.alias("begin"), end.alias("end"))
