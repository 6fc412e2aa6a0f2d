"""Build a sequence packing plan from a histogram of piece lengths (Krell, Kosec, Perez and Fitzgibbon, 2021).

Enumerate all combinations of a few lengths that fill a window exactly, then use non-negative least squares to find
the repeat counts that best match the histogram. The counts are rounded, and the remaining pieces are packed
greedily. Planning cost and plan size depend only on the window size, never on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``pieces`` maps each length to its count per sequence."""

    pieces: Counter[int]
    repeats: int


class Slot(NamedTuple):
    """Placement of the pieces of one length with ranks in [``first_rank``, ``end_rank``).

    Positions are token offsets into the concatenation of all windows. Pieces are placed from ``position`` in
    contiguous groups of ``together``, and consecutive groups start ``stride`` tokens apart.
    """

    length: int
    first_rank: int
    end_rank: int
    position: int
    together: int
    stride: int


def plan_slots(histogram: np.ndarray, max_depth: int, max_padding: int) -> list[Slot]:
    """Plan slots for exactly ``histogram[n]`` pieces of each length n. The window size is ``len(histogram) - 1``.

    Pieces that cannot fill a window to within ``max_padding`` are concatenated last and may cross window boundaries.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    combinations = enumerate_exact_fits(histogram, max_depth)
    patterns = [
        *_build_rounded_patterns(*solve_repeats(combinations, histogram), remaining),
        *_build_greedy_patterns(remaining, max_padding),
    ]

    slots, ranks, position = [], Counter(), 0

    def add_slot(length: int, count: int, *placement: int) -> None:
        slots.append(Slot(length, ranks[length], ranks[length] + count, *placement))
        ranks[length] += count

    for pieces, repeats in patterns:
        offset = 0
        for length, per_window in sorted(pieces.items(), reverse=True):
            add_slot(
                length, per_window * repeats, position + offset, per_window, window
            )
            offset += length * per_window
        position += repeats * window
    for length, total in reversed(list(enumerate(histogram.tolist()))):
        if count := total - ranks[length]:
            add_slot(length, count, position, 1, length)
            position += count * length
    return slots


def enumerate_exact_fits(histogram: np.ndarray, max_depth: int) -> np.ndarray:
    """Return one zero-padded column per combination of up to ``max_depth`` observed lengths that fills a window."""
    window = len(histogram) - 1
    usable = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(usable)
    prefixes = np.zeros((0, 1), np.int64)
    for remaining_depth in range(max_depth, 1, -1):
        capacity = window - prefixes.sum(axis=0)
        min_length = prefixes.max(axis=0, initial=0)
        prefix_idx, length_idx = np.nonzero(
            (lengths >= min_length[:, None])
            & (lengths * remaining_depth <= capacity[:, None])
        )
        prefixes = np.vstack([prefixes[:, prefix_idx], lengths[length_idx]])
    last_length = window - prefixes.sum(axis=0)
    return np.ascontiguousarray(
        np.vstack([prefixes, last_length])[:, usable[last_length]]
    )


def solve_repeats(
    combinations: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combinations and repeat counts that minimize the length-weighted sum of squared residuals.

    Uses the Lawson-Hanson active-set method, so it selects no more combinations than there are distinct lengths.
    The inverse Gram matrix of the active set is updated incrementally; its unused rows and columns are all zeros.
    """
    weights = np.linspace(0, 1, len(histogram))
    size = np.count_nonzero(histogram)
    active, repeats, inverse = (
        np.zeros((len(combinations), size), np.int64),
        np.zeros(size),
        np.zeros((size, size)),
    )

    def weighted_dot(columns: np.ndarray, per_length: np.ndarray) -> np.ndarray:
        return sum(map((weights * per_length).take, columns))

    def compute_residual() -> np.ndarray:
        return histogram - np.bincount(
            active.ravel(), np.tile(repeats, len(active)), len(histogram)
        )

    def update_inverse(direction: np.ndarray, divisor: float) -> None:
        rows = np.flatnonzero(np.abs(direction) > 1e-12)
        inverse[rows] += np.outer(direction[rows] / divisor, direction)

    for _ in range(10 * size if combinations.size else 0):
        gradient = weighted_dot(combinations, compute_residual())
        free = np.flatnonzero(~active.any(axis=0))
        entering = combinations[:, gradient.argmax()]
        column = np.bincount(entering, minlength=len(histogram))
        gram_column = weighted_dot(active, column)
        direction = inverse @ gram_column
        schur_complement = weights @ column**2 - gram_column @ direction
        if (
            gradient.max() <= 1e-9 * histogram.max()
            or schur_complement <= 1e-9
            or not len(free)
        ):
            break
        active[:, free[0]], direction[free[0]] = entering, -1
        update_inverse(direction, schur_complement)
        while (
            negative := np.flatnonzero(
                repeats + (step := inverse @ weighted_dot(active, compute_residual()))
                < 0
            )
        ).size:
            step_sizes = repeats[negative] / -step[negative]
            leaving = negative[step_sizes.argmin()]
            repeats += step_sizes.min() * step
            update_inverse(inverse[leaving].copy(), -inverse[leaving, leaving])
            active[:, leaving] = repeats[leaving] = inverse[leaving] = inverse[
                :, leaving
            ] = 0
        repeats += step
    return active[:, repeats > 0], repeats[repeats > 0]


def _build_rounded_patterns(
    combinations: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> Iterator[PackingPattern]:
    """Allocate each combination from ``remaining`` using its rounded repeat count, capped by the available pieces."""
    for index in np.argsort(-repeats, kind="stable"):
        pieces = Counter(filter(None, combinations[:, index].tolist()))
        if count := _allocate_pieces(remaining, pieces, round(repeats[index])):
            yield PackingPattern(pieces, count)


def _build_greedy_patterns(
    remaining: np.ndarray, max_padding: int
) -> Iterator[PackingPattern]:
    """Fill windows with the longest pieces that still fit, skipping lengths that would need too much padding."""
    while remaining.any():
        pieces = Counter()
        capacity = len(remaining) - 1
        max_length = len(remaining) - 1
        while (
            candidates := np.flatnonzero(remaining[: min(capacity, max_length) + 1])
        ).size:
            length = int(candidates[-1])
            pieces[length] = min(int(remaining[length]), capacity // length)
            capacity = capacity - length * pieces[length]
            max_length = length - 1
        if capacity <= max_padding:
            yield PackingPattern(
                pieces, _allocate_pieces(remaining, pieces, remaining.max())
            )
        else:
            remaining[max(pieces)] = 0


def _allocate_pieces(
    remaining: np.ndarray, pieces: Counter[int], max_repeats: int
) -> int:
    count = int(
        min(
            max_repeats,
            *(remaining[length] // per_window for length, per_window in pieces.items()),
        )
    )
    for length, per_window in pieces.items():
        remaining[length] -= count * per_window
    return count
