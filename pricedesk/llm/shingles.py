"""Split batches of texts into words and compute hashed word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricedesk.llm.arrays import (
    HASH_MULTIPLIER,
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
)


def split_words(texts: pa.Array, separators: bytes) -> pa.ListArray:
    """Split each text into words on ASCII whitespace and the ``separators`` bytes, lowercasing ASCII letters."""
    data, offsets = byte_view(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    normalized = binary_array(
        data.tobytes().lower().translate(translation_table), offsets
    )
    word_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
    words = word_lists.values.view(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return list_array(
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.dictionary_encode()
    distinct_hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(distinct_hashes, np.uint64)[encoded.indices.to_numpy()]


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in order, and per-text offsets. A shorter text is one shingle."""
    lengths = np.diff(offsets)
    words_remaining = np.repeat(offsets[1:], lengths) - np.arange(len(word_hashes))
    hashes = word_hashes.copy()
    for step in range(1, width):
        np.copyto(
            hashes[:-step],
            hashes[:-step] * HASH_MULTIPLIER + word_hashes[step:],
            where=words_remaining[:-step] > step,
        )
    is_shingle = words_remaining >= np.repeat(np.minimum(lengths, width), lengths)
    return hashes[is_shingle].view(np.int64), lengths_to_offsets(is_shingle)[offsets]
