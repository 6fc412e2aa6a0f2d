"""NumPy views of Arrow columns, for work inside a task.

Rows of varying length are held as one flat array with ``offsets``: row i is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# An odd number with well-mixed bits: 2^64 over the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITESPACE = re.compile(rb"\s")


def slice_batches(
    batches: Iterable[Batch], slice_bytes: int = 4 << 20
) -> Iterator[Batch]:
    """Cut arrays of texts, or batches with a ``text`` column, into slices of ``slice_bytes`` plus one text at most."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
            :-1
        ]
        edges = run_offsets(starts // slice_bytes)
        for begin, end in zip(edges, edges[1:]):
            yield batch.slice(begin, end - begin)


def cut_at_blanks(
    texts: pa.Array, piece_bytes: int = 1 << 18
) -> tuple[pa.Array, np.ndarray]:
    """The texts in pieces, a long one cut before ASCII white space every ``piece_bytes`` or so, and their offsets."""
    (data, offsets), cuts = byte_view(texts), []
    for row in np.flatnonzero(np.diff(offsets) > piece_bytes):
        place = offsets[row]
        while blank := _WHITESPACE.search(data, place + piece_bytes, offsets[row + 1]):
            cuts.append((row, place := blank.start()))
    rows, places = np.array(cuts, np.int64).reshape(-1, 2).T
    n_pieces = np.bincount(rows, minlength=len(texts)) + 1
    return binary_array(data, np.insert(offsets, rows + 1, places)), lengths_to_offsets(
        n_pieces
    )


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array. Null is empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Flat values as a column of arrays."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def python_strings(texts: pa.Array) -> list[str]:
    """The texts as strings. Null is empty, and bytes that are not UTF-8 become replacement characters."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def code_points(text: str) -> np.ndarray:
    """One number for each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def map_characters(
    points: np.ndarray, function: Callable[[str], int], dtype: np.dtype | str
) -> np.ndarray:
    """The function's value for every code point. It is called once for each distinct character."""
    present = np.zeros(points.max(initial=0) + 1, bool)
    present[points] = True
    table = np.zeros(len(present), dtype)
    table[present] = [function(chr(point)) for point in np.flatnonzero(present)]
    return table[points]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of every flat element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which no key changes."""
    edge = np.ones(len(keys[0]) + 1, bool)
    edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(edge)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by a numeric key so that no key is split. Groups must be bounded."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        last = run_offsets(batch[key].to_numpy())[-2]
        if last:
            yield batch.slice(0, last)
        held = batch.slice(last)
    if held is not None:
        yield held
