"""Byte-pair encoding (BPE) and decoding of a corpus, with frequent words cached in a finite-state transducer.

Spark counts words across all documents. The most frequent are encoded once and compiled with their token IDs into a
minimal transducer that each executor memory-maps. Tasks look up words in this lexicon and run the exact BPE merge
only on cache misses, so the lexicon size affects performance but never the output.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.llm.arrays import (
    binary_array,
    byte_view,
    cut_at_blanks,
    slice_batches,
    list_array,
    lengths_to_offsets,
    python_strings,
)
from pricedesk.llm.transducer import Transducer
from pricedesk.llm.vocabulary import Vocabulary, pretokenize
from pricedesk.workspace import resolve_hadoop_path, new_scratch_path, scratch_tables

_IDS = pa.list_(pa.int32())
_SLICE_BYTES = 2 << 20
LEXICON_WORDS = 200_000


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Add ``token_ids`` for each full ``text``, matching the tokenizers library with ``add_special_tokens=False``.

    Special tokens already in the text map to their IDs. Null, empty and whitespace-only texts produce no IDs, and
    long texts are processed in chunks. All rows are preserved, including duplicates, and empty input gives empty
    output. An existing ``token_ids`` column is replaced; other columns are preserved.
    """
    encoder = _build_encoder(docs, vocabulary, lexicon_words)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoder(batches)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each expression that uses the IDs.
    return docs.withColumn("token_ids", encode_udf.asNondeterministic()("text"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``: the space-separated token strings for ``token_ids``, including special tokens.

    This matches the tokenizers library when the tokenizer file specifies no decoder. Null and unknown IDs are skipped,
    and a null list is treated as empty. An existing ``decoded`` column is replaced; other columns are preserved.
    """
    id_to_token = pa.array(vocabulary.tokens, pa.string())

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, id_to_token)

    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """Encode and decode using one Python worker per task; chaining ``encode`` and ``decode`` would need two.

    Adds ``packed_ids`` (little-endian uint32 token IDs, the format trainers read) and the ``decoded`` text.
    """
    encoder = _build_encoder(docs, vocabulary, lexicon_words)
    output_cols = ["packed_ids", "decoded"]

    @F.arrow_udf("struct<packed_ids: binary, decoded: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_token = pa.array(vocabulary.tokens, pa.string())
        for ids in encoder(batches):
            flat_ids, offsets = _flatten_lists(ids)
            packed_ids = binary_array(flat_ids.to_numpy().astype("<u4"), 4 * offsets)
            yield pa.StructArray.from_arrays(
                [packed_ids, _decode_ids(ids, id_to_token)], output_cols
            )

    results = round_trip_udf.asNondeterministic()("text").alias("results")
    return (
        docs.drop(*output_cols)
        .select(F.struct("*").alias("original"), results)
        .select("original.*", "results.*")
    )


def get_frequent_words(
    docs: DataFrame, n_words: int, max_bytes: int = 64
) -> list[bytes]:
    """Return the ``n_words`` most frequent words of at most ``max_bytes`` bytes, breaking ties in byte order.

    A histogram of word counts gives a minimum frequency, which prunes the candidates before the final sort.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in slice_batches(
            cut_at_blanks(batch["text"])[0] for batch in slice_batches(batches)
        ):
            counts = pretokenize(python_strings(chunks)).values.value_counts()
            yield pa.record_batch(counts.flatten(), names=["word", "count"])

    counts = docs.select("text").mapInArrow(count_words, "word binary, count long")
    totals = (
        counts.filter(F.length("word") <= max_bytes)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with scratch_tables(docs.sparkSession) as store:
        totals = store(totals)
        histogram = totals.groupBy("count").agg(F.count("*").alias("n_words"))
        top_bins = histogram.orderBy(F.desc("count")).limit(n_words).collect()
        cumulative_bins = zip(top_bins, accumulate(row.n_words for row in top_bins))
        min_count = next(
            (
                row["count"]
                for row, running_total in cumulative_bins
                if running_total >= n_words
            ),
            0,
        )
        ranked = totals.filter(F.col("count") >= min_count).orderBy(
            F.desc("count"), "word"
        )
        return ranked.limit(n_words).toArrow()["word"].to_pylist()


def encode_texts(
    texts: list[str], vocabulary: Vocabulary, lexicon: Transducer
) -> pa.ListArray:
    """Encode a batch of texts to token IDs, looking up or merging each distinct word only once."""
    parts, special_ids, n_parts = _split_on_special_tokens(texts, vocabulary.special)
    words = pretokenize(parts)
    dict_encoded = words.values.dictionary_encode()
    is_cached, ids, offsets = lexicon.look_up(*byte_view(dict_encoded.dictionary))
    merged_ids = [
        vocabulary.merge(word)
        for word in dict_encoded.dictionary.filter(~is_cached).to_pylist()
    ]

    # Lookup table layout: lexicon results for all distinct words, then cache misses, then each part's special token.
    id_table = pa.concat_arrays(
        [
            list_array(ids.astype(np.int32), offsets),
            pa.array(merged_ids + special_ids, _IDS),
        ]
    )
    word_indices = np.where(
        is_cached, np.arange(len(is_cached)), len(is_cached) + np.cumsum(~is_cached) - 1
    )
    part_ends = words.offsets.to_numpy()[1:]
    special_indices = len(is_cached) + len(merged_ids) + np.arange(len(parts))
    id_lists = id_table.take(
        np.insert(
            word_indices[dict_encoded.indices.to_numpy()], part_ends, special_indices
        )
    )
    text_offsets = np.append(0, part_ends + np.arange(1, len(parts) + 1))[
        lengths_to_offsets(n_parts)
    ]
    return list_array(id_lists.values, id_lists.offsets.to_numpy()[text_offsets])


def _build_encoder(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int
) -> Callable[..., Iterator[pa.ListArray]]:
    """Compile and distribute the corpus lexicon, and return a function that encodes text batches on executors."""
    entries = (
        (word, vocabulary.merge(word))
        for word in get_frequent_words(docs, lexicon_words)
    )
    lexicon_file = _distribute_lexicon(docs.sparkSession, Transducer.compile(entries))

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        lexicon = Transducer.map_file(SparkFiles.get(lexicon_file))
        for chunks, offsets in map(cut_at_blanks, slice_batches(batches, _SLICE_BYTES)):
            slices = map(python_strings, slice_batches([chunks], _SLICE_BYTES))
            ids = pa.concat_arrays(
                [encode_texts(texts, vocabulary, lexicon) for texts in slices]
            )
            yield list_array(ids.values, ids.offsets.to_numpy()[offsets])

    return encode_batches


def _decode_ids(ids: pa.Array, id_to_token: pa.Array) -> pa.Array:
    flat, offsets = _flatten_lists(ids)
    tokens = id_to_token.take(
        pc.if_else(
            pc.less(flat.cast(pa.uint32(), safe=False), len(id_to_token)), flat, None
        )
    )
    if tokens.null_count:
        tokens, offsets = (
            tokens.drop_null(),
            lengths_to_offsets(np.array(tokens.is_valid()))[offsets],
        )
    return pc.binary_join(list_array(tokens, offsets), " ")


def _split_on_special_tokens(
    texts: list[str], special_tokens: dict[str, int]
) -> tuple[list[str], list[list[int]], list[int]]:
    """Return the text parts between special tokens, the token ID after each (if any), and the part count per text."""
    pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    parts, special_ids, n_parts = [], [], []
    for text in texts:
        split = pattern.split(text)
        parts += split[::2]
        special_ids += [[special_tokens[token]] for token in split[1::2]] + [[]]
        n_parts.append(len(split) // 2 + 1)
    return parts, special_ids, n_parts


def _flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def _distribute_lexicon(spark: SparkSession, lexicon: Transducer) -> str:
    """Write the lexicon to shared storage, distribute it to executors via ``addFile``, and return its file name."""
    fs, path = resolve_hadoop_path(spark, new_scratch_path(spark, "lexicon"))
    stream = fs.create(path, False)
    try:
        stream.write(lexicon.to_bytes())
    finally:
        stream.close()
    uri = fs.makeQualified(path).toUri().toString()
    spark.sparkContext.addFile(uri)
    return posixpath.basename(uri)
