"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), limited to a maximum comparison depth.

Multikey quicksort separates most suffixes within their first bytes. Those still tied at the shallow depth are likely
to share a much longer prefix, so each tied group is sorted with a blind trie, which reads each suffix only once.
"""

from __future__ import annotations

import numpy as np

from pricedesk.llm.arrays import lengths_to_offsets, concat_ranges

# Quicksort compares eight bytes at a time.
KEY_BYTES = 8


def sort_suffixes(
    data: bytes,
    suffixes: np.ndarray,
    bucket_offsets: np.ndarray,
    depth: int,
    shallow_depth: int = 64,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each bucket by their first ``depth`` bytes. Every suffix must be at least that long.

    ``suffixes`` holds positions in ``data``, and ``bucket_offsets`` indexes into ``suffixes``. Returns the suffix array
    and a mask of the entries that share those bytes with the previous entry in their bucket. The sort is stable.
    """
    shallow_depth = min(shallow_depth, depth) // KEY_BYTES * KEY_BYTES
    suffix_array, tied_groups = multikey_quicksort(
        data, suffixes, bucket_offsets, shallow_depth
    )
    suffix_array, is_duplicate = suffix_array.tolist(), bytearray(len(suffix_array))
    for start, end in tied_groups:
        trie = BlindTrie()
        for suffix in suffix_array[start:end]:
            trie.insert(
                int.from_bytes(data[suffix + shallow_depth : suffix + depth]), suffix
            )
        is_duplicate[start:end] = b"\1" * (end - start)
        for equal_suffixes in trie.leaves():
            suffix_array[start : start + len(equal_suffixes)] = equal_suffixes
            is_duplicate[start] = 0
            start += len(equal_suffixes)
    return np.array(suffix_array, np.int64), np.frombuffer(is_duplicate, bool)


def multikey_quicksort(
    data: bytes, suffixes: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the suffixes sorted to ``depth`` bytes within each bucket, and the (start, end) of each tied group.

    Each iteration applies a three-way partition to all active partitions at once. Only suffixes whose key equals the
    pivot advance to the next key.
    """
    key_view = sliding_key_view(data, ">u8")
    suffix_array = suffixes.copy()
    starts = bucket_offsets[:-1]
    sizes = np.diff(bucket_offsets)
    depths = np.zeros_like(sizes)
    tied_groups = []
    rng = np.random.default_rng(0)
    while len(sizes):
        is_tied = (sizes > 1) & (depths >= depth)
        tied_groups += zip(starts[is_tied].tolist(), (starts + sizes)[is_tied].tolist())
        is_active = (sizes > 1) & ~is_tied
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]

        positions = concat_ranges(starts, sizes)
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        keys = key_view[suffix_array[positions] + depths[partition_ids]].astype(
            np.uint64
        )
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][
            partition_ids
        ]
        child_ids = 3 * partition_ids + (keys >= pivots) + (keys > pivots)
        suffix_array[positions] = suffix_array[
            positions[np.argsort(child_ids, kind="stable")]
        ]

        child_sizes = np.bincount(child_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + child_sizes.cumsum(axis=1) - child_sizes).ravel()
        sizes = child_sizes.ravel()
        depths = (depths[:, None] + [0, KEY_BYTES, 0]).ravel()
    return suffix_array, tied_groups


def sliding_key_view(data: bytes | np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view whose element i is the eight bytes starting at offset i."""
    return np.ndarray(max(len(data) - KEY_BYTES + 1, 0), dtype, data, strides=1)


class BlindTrie:
    """A binary trie that stores only the bit positions where keys branch. Keys are equal-length strings as integers.

    An internal node is ``[bit, zero child, one child]`` and a leaf is ``[-1, key, values]``.
    """

    def __init__(self) -> None:
        self._root: list = []

    def insert(self, key: int, value: int) -> None:
        """Insert a value: descend to a leaf ignoring skipped bits, then compare keys to find the branching bit."""
        node = self._root
        if not node:
            node += -1, key, []
        while node[0] >= 0:
            node = node[1 + (key >> node[0] & 1)]
        if node[1] == key:
            node[2].append(value)
            return
        branch_bit = (node[1] ^ key).bit_length() - 1
        node = self._root
        while node[0] > branch_bit:
            node = node[1 + (key >> node[0] & 1)]
        subtree, leaf = node.copy(), [-1, key, [value]]
        node[:] = (
            (branch_bit, subtree, leaf)
            if key >> branch_bit & 1
            else (branch_bit, leaf, subtree)
        )

    def leaves(self) -> list[list[int]]:
        """Return one list of values per key, sorted by key. Each list is in insertion order."""
        leaf_values = []
        stack = [self._root] if self._root else []
        while stack:
            bit, left, right = stack.pop()
            if bit < 0:
                leaf_values.append(right)
            else:
                stack += right, left
        return leaf_values
