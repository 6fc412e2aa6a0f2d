"""Token-group matrix rows: bounded groups of similar sets, each stored as a token union and a membership bitmap."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricedesk.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)

GROUP_SCHEMA = (
    "group long, cluster struct<family: long, core: long>, lane long, lanes long, probes array<long>, "
    "sets struct<nodes: array<long>, sizes: array<long>, copies: array<long>, union: array<long>, bits: binary>"
)
LINK_SCHEMA = "node long, leader long, n_links long"

_TOKENS_PER_PRODUCT = 4096
_LINKS_PER_BATCH = 100_000


class TokenGroup(NamedTuple):
    """A group's member ids, set sizes, copy counts, sorted token union and token-by-member bitmap."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    def membership(self, token_idx: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the 0/1 token-by-member matrix for the given indices into ``union``, in chunks of bounded size."""
        for start in range(0, len(token_idx), _TOKENS_PER_PRODUCT):
            yield np.unpackbits(
                self.bits[token_idx[start : start + _TOKENS_PER_PRODUCT]],
                axis=1,
                count=len(self.nodes),
            )


def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sets sorted by ``group`` into one row per group. A group's probes are the union of its members' probes."""
    for batch in rebatch_by_key(batches, "group"):
        group_offsets = run_offsets(batch["group"].to_numpy())
        offsets = batch["tokens"].offsets.to_numpy()
        tokens = batch["tokens"].values.to_numpy()
        n_probes = batch["n_probes"].to_numpy()
        unions, probes, bitmaps = [], [], []
        for start, end in zip(group_offsets, group_offsets[1:]):
            union, token_idx = np.unique(
                tokens[offsets[start] : offsets[end]], return_inverse=True
            )
            member_idx = parent_indices(offsets[start : end + 1])
            bitmap = np.zeros((len(union), (end - start + 7) // 8), np.uint8)
            np.add.at(
                bitmap,
                (token_idx, member_idx // 8),
                (128 >> member_idx % 8).astype(np.uint8),
            )
            unions.append(union)
            bitmaps.append(bitmap.tobytes())
            probes.append(
                np.unique(
                    tokens[concat_ranges(offsets[start:end], n_probes[start:end])]
                )
            )
        fields = [
            list_array(batch[name], group_offsets)
            for name in ("node", "size", "copies")
        ]
        sets = pa.StructArray.from_arrays(
            [*fields, _to_list_array(unions), pa.array(bitmaps, pa.binary())],
            TokenGroup._fields,
        )
        keys = batch.select(["group", "cluster", "lane", "lanes"]).take(
            group_offsets[:-1]
        )
        yield keys.append_column("probes", _to_list_array(probes)).append_column(
            "sets", sets
        )


def link_groups(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Link similar sets between each row's ``queries`` and ``sets`` groups, which may be the same group.

    Matching pairs are aggregated within the task and never emitted. Each comparison yields one row per linked set,
    with the number of documents it links to and the smallest set id in its local connected component.
    """
    for batch in batches:
        buffer, n_buffered = [], 0
        for row_number, (queries, group) in enumerate(
            zip(_unpack_groups(batch["queries"]), _unpack_groups(batch["sets"])), 1
        ):
            buffer.append(
                _summarize_links(
                    queries, group, compute_link_matrix(queries, group, threshold)
                )
            )
            n_buffered += buffer[-1].shape[1]
            if n_buffered >= _LINKS_PER_BATCH or row_number == len(batch):
                yield pa.record_batch(
                    list(np.concatenate(buffer, axis=1)),
                    names=["node", "leader", "n_links"],
                )
                buffer, n_buffered = [], 0


def compute_link_matrix(
    queries: TokenGroup, group: TokenGroup, threshold: Fraction
) -> np.ndarray:
    """Return a boolean query-by-member matrix of the pairs whose Jaccard similarity is at least ``threshold``.

    A query's overlap with the group's union is an upper bound on its overlap with any member. Exact overlaps are
    computed only for queries whose bound could meet the threshold, given the size of the group's smallest member.
    """

    def meets_threshold(
        overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size + other_size - overlap) * threshold.numerator
        )

    links = np.zeros((len(queries.nodes), len(group.nodes)), bool)
    _, query_token_idx, group_token_idx = np.intersect1d(
        queries.union, group.union, assume_unique=True, return_indices=True
    )
    max_overlap = sum(
        chunk.sum(axis=0, dtype=np.int64)
        for chunk in queries.membership(query_token_idx)
    )
    candidates = np.flatnonzero(
        meets_threshold(
            max_overlap, queries.sizes, np.maximum(max_overlap, group.sizes.min())
        )
    )
    if len(candidates):
        overlaps = sum(
            (
                query_chunk[:, candidates].T.astype(np.float32)
                @ group_chunk.astype(np.float32)
            ).astype(np.int64)
            for query_chunk, group_chunk in zip(
                queries.membership(query_token_idx), group.membership(group_token_idx)
            )
        )
        links[candidates] = meets_threshold(
            overlaps, queries.sizes[candidates, None], group.sizes
        )
    return links


def _summarize_links(
    queries: TokenGroup, group: TokenGroup, links: np.ndarray
) -> np.ndarray:
    """Return the node id, leader and link count of each linked set, finding leaders by min-label propagation."""
    is_self_join = queries.nodes[0] == group.nodes[0]
    if is_self_join:
        np.fill_diagonal(links, True)
    query_labels = queries.nodes
    group_labels = group.nodes
    sentinel = np.iinfo(np.int64).max
    while True:
        group_labels = np.minimum(
            group_labels, np.where(links, query_labels[:, None], sentinel).min(axis=0)
        )
        query_labels, prev_labels = (
            np.minimum(
                query_labels, np.where(links, group_labels, sentinel).min(axis=1)
            ),
            query_labels,
        )
        if np.array_equal(query_labels, prev_labels):
            break
    summary = np.stack(
        [
            queries.nodes,
            query_labels,
            links @ group.copies - is_self_join * queries.copies,
        ]
    )
    if not is_self_join:
        summary = np.concatenate(
            [summary, np.stack([group.nodes, group_labels, queries.copies @ links])],
            axis=1,
        )
    return summary[:, summary[2] > 0]


def _unpack_groups(sets: pa.StructArray) -> Iterator[TokenGroup]:
    *list_columns, bitmaps = sets.flatten()
    views = [
        (column.values.to_numpy(), column.offsets.to_numpy()) for column in list_columns
    ]
    for row, bitmap in enumerate(bitmaps):
        nodes, sizes, copies, union = (
            values[offsets[row] : offsets[row + 1]] for values, offsets in views
        )
        yield TokenGroup(
            nodes,
            sizes,
            copies,
            union,
            np.frombuffer(bitmap.as_buffer(), np.uint8).reshape(len(union), -1),
        )


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    return list_array(
        np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
    )
