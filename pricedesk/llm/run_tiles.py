"""Split word sequences into overlapping tiles for each octave of periods, and find tandem repeats within a tile.

Octave k covers the periods in [2^k, 2^(k+1)). Word i *matches* at period q if it equals word i + q. A run is a
contiguous span of matches plus its final period. Boundaries are spaced closely enough that every run of an octave
has a match at one of them. A tile covers the words within that spacing of its boundary, plus one more period.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from pricedesk.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Number of words probed on each side of a boundary before its tile is created.
_PROBES = 4


@dataclass(frozen=True)
class PeriodicityConfig:
    """Thresholds for a run: at least ``min_exponent`` repetitions of its smallest period and ``min_length`` words."""

    min_exponent: int = 4
    min_length: int = 6

    def __post_init__(self) -> None:
        if self.min_exponent < 2:
            raise ValueError(
                f"min_exponent must be at least 2, not {self.min_exponent}"
            )

    def spacing(self, octave: int) -> int:
        """Return the boundary spacing: a lower bound on the match count of any run whose period is in the octave."""
        return max(
            (self.min_exponent - 1) << octave, self.min_length - (2 << octave) + 1
        )


def iter_tiles_by_octave(
    word_ids: np.ndarray, offsets: np.ndarray, periodicity: PeriodicityConfig
) -> Iterator[tuple[int, tuple]]:
    """Yield (octave, ``compute_tiles`` result) for each octave whose runs could fit in the longest text."""
    for octave in range(
        (int(np.diff(offsets).max(initial=0)) // periodicity.min_exponent).bit_length()
    ):
        yield octave, compute_tiles(
            word_ids, offsets, octave, periodicity.spacing(octave)
        )


def compute_tiles(
    word_ids: np.ndarray, offsets: np.ndarray, octave: int, spacing: int
) -> tuple[np.ndarray, ...]:
    """Return each tile's text index and its start, boundary and end positions in the flattened ``word_ids``.

    A run matches for half the spacing on at least one side of a boundary. Tiles are pruned if probing a few words on
    each side rules this out for every period in the octave. Words from neighbouring texts do not affect the result.
    """
    periods = np.arange(1 << octave, 2 << octave)
    tile_counts = np.maximum(np.diff(offsets) - periods[0], 0) // spacing
    text_idx = parent_indices(lengths_to_offsets(tile_counts))
    boundaries = (
        offsets[text_idx]
        + concat_ranges(np.ones_like(tile_counts), tile_counts) * spacing
        - 1
    )
    tile_idx, period = np.nonzero(
        word_ids.take(boundaries[:, None] + periods, mode="clip")
        == word_ids[boundaries, None]
    )
    period, max_pos = (
        periods[period],
        offsets[text_idx[tile_idx] + 1] - periods[period] - 1,
    )

    def probes_match(distance: int) -> np.ndarray:
        positions = (
            boundaries[tile_idx] + round(distance * step / _PROBES)
            for step in range(_PROBES + 1)
        )
        matches = (
            (pos <= max_pos)
            & (
                word_ids.take(pos, mode="clip")
                == word_ids.take(pos + period, mode="clip")
            )
            for pos in positions
        )
        return np.logical_and.reduce(list(matches))

    candidates = np.unique(
        tile_idx[probes_match(spacing // 2) | probes_match(spacing // 2 - spacing)]
    )
    text_idx, boundaries = text_idx[candidates], boundaries[candidates]
    starts = np.maximum(boundaries - spacing + 1, offsets[text_idx])
    return (
        text_idx,
        starts,
        boundaries,
        np.minimum(boundaries + spacing + periods[-1], offsets[text_idx + 1]),
    )


def find_tile_fragments(
    word_ids: list[int], boundary: int, octave: int, spacing: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (period, start, end) for each span of at least ``spacing`` matches that covers the tile's boundary.

    One Z-function gives the match lengths after the boundary for all periods at once, and another gives those before
    it. Non-primitive periods, whose words are themselves a repeat, are skipped because a smaller period covers them.
    """
    suffix = word_ids[boundary:]
    reversed_prefix = word_ids[:boundary][::-1]
    max_period = min(2 << octave, len(suffix)) - 1
    z_forward = z_function(suffix, max_period + 1)
    z_backward = None
    smallest_period = 1
    for period in range(1 << octave, max_period + 1):
        while smallest_period + z_forward[smallest_period] < period:
            smallest_period += 1
        if not z_forward[period] or (
            smallest_period < period and period % smallest_period == 0
        ):
            continue
        z_backward = z_backward or z_function(
            [*reversed_prefix, None, *suffix[:max_period][::-1], *reversed_prefix],
            boundary + max_period + 1,
        )
        n_after = min(z_forward[period], spacing)
        n_before = z_backward[boundary + 1 + max_period - period]
        if n_after + n_before >= spacing:
            yield period, boundary - n_before, boundary + n_after


def z_function(items: Sequence, count: int) -> list[int]:
    """Return the length of the longest common prefix of ``items`` and each of its first ``count`` suffixes."""
    size, left, right = len(items), 0, 0
    lengths = [size] * count
    for i in range(1, count):
        length = min(right - i, lengths[i - left]) if i < right else 0
        while i + length < size and items[length] == items[i + length]:
            length += 1
        lengths[i] = length
        if i + length > right:
            left, right = i, i + length
    return lengths
