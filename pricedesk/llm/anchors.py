"""Split texts into segments so that identical windows get the same anchor regardless of position.

A window's anchor is its minimizer: the leftmost substring with the smallest hash among those about a third of its
length. Adjacent windows usually share a minimizer, and each run of such windows forms a segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pricedesk.llm.arrays import HASH_MULTIPLIER
from pricedesk.llm.suffix_sort import KEY_BYTES, sliding_key_view

# Sized to fit in the CPU cache.
_WINDOWS_PER_BLOCK = 1 << 15
_HALF_WORD_BITS = np.uint64(32)
_HIGH_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


class Segments(NamedTuple):
    """Parallel arrays of each segment's source row, start offset in the data, window count and anchor.

    ``shift`` is the anchor's offset within the first window, and ``anchor`` is its hash.
    """

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    shift: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Segments:
        """Return the segments selected by an index array, boolean mask or slice."""
        return Segments(*(column[selection] for column in self))


def split_segments(data: np.ndarray, offsets: np.ndarray, window: int) -> Segments:
    """Return ordered segments that cover every window of ``window`` bytes within each text exactly once."""
    n_anchor_keys = max(1, window // (3 * KEY_BYTES))
    blocks = [np.empty((3, 0), np.int64)]
    prev_position = -1
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_BLOCK):
        hashes = _hash_substrings(
            data[start : start + _WINDOWS_PER_BLOCK + window - 1], n_anchor_keys
        )
        positions = _sliding_argmin(hashes, window - n_anchor_keys * KEY_BYTES + 1)
        run_starts = np.flatnonzero(np.diff(positions, prepend=prev_position - start))
        blocks.append(
            np.stack(
                [
                    start + run_starts,
                    start + positions[run_starts],
                    hashes[positions[run_starts]].view(np.int64),
                ]
            )
        )
        prev_position = start + positions[-1]
    run_starts, positions, anchors = np.concatenate(blocks, axis=1)

    # The runs above can cross text boundaries. Split them at each text's start and clip to its last full window.
    starts = np.sort(np.concatenate([run_starts, offsets[:-1]]))
    rows = np.searchsorted(offsets[:-1], starts, "right") - 1
    n_windows = (
        np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1] - window + 1)
        - starts
    )
    rows, starts, n_windows = (
        column[n_windows > 0] for column in (rows, starts, n_windows)
    )
    run_indices = np.searchsorted(run_starts, starts, "right") - 1
    return Segments(
        rows, starts, n_windows, positions[run_indices] - starts, anchors[run_indices]
    )


def _hash_substrings(data: np.ndarray, n_keys: int) -> np.ndarray:
    """Hash the substring of ``n_keys * 8`` bytes starting at each position."""
    keys = sliding_key_view(data, "<u8") * HASH_MULTIPLIER
    keys ^= keys >> _HALF_WORD_BITS
    hashes = np.zeros(len(keys) - (n_keys - 1) * KEY_BYTES, np.uint64)
    for offset in range(0, n_keys * KEY_BYTES, KEY_BYTES):
        hashes += keys[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the high 32 bits."""
    minima = hashes & _HIGH_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & ~_HIGH_BITS_MASK).view(np.int64)
