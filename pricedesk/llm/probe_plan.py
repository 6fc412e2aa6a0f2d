"""Jointly tune the number of LSH tables, hash bits and probes to reach a target recall at the lowest cost.

Smaller buckets yield fewer false positives but need more probes, and the best trade-off depends on the data. Each
configuration is therefore evaluated on a bounded sample of queries, their true neighbours and indexed vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np

from pricedesk.llm.cross_polytope import CrossPolytope

# Approximate cost of ranking, sending and looking up one probe, measured in inner products.
_PRODUCTS_PER_PROBE = 4
# Number of hash bit widths to try, starting from the largest.
_SHAPES = 3


class TuningSample(NamedTuple):
    """Sampled ``queries``, their true ``neighbours``, and a background sample of indexed vectors (``others``).

    ``near`` holds each neighbour's query index. Each vector in ``others`` represents ``weight`` indexed vectors.
    """

    queries: np.ndarray
    neighbours: np.ndarray
    near: np.ndarray
    others: np.ndarray
    weight: float


class ProbePlan(NamedTuple):
    """A plan with ``n_probes`` probes per table of ``hashing`` and about ``products`` inner products per query."""

    hashing: CrossPolytope
    n_probes: int
    products: float

    @property
    def work(self) -> float:
        """Estimated cost per query, measured in inner products."""
        return (
            self.products + _PRODUCTS_PER_PROBE * self.n_probes * self.hashing.n_tables
        )


def find_cheapest_plan(
    sample: TuningSample, max_hashing: CrossPolytope, target_recall: float
) -> ProbePlan:
    """Return the lowest-cost plan that uses no more tables or bits than ``max_hashing``."""
    candidates = (
        replace(max_hashing, bits=bits)
        for bits in range(max_hashing.bits, 0, -1)[:_SHAPES]
    )
    return min(
        (
            plan
            for hashing in candidates
            for plan in plans(sample, hashing, target_recall)
        ),
        key=lambda plan: plan.work,
    )


def plans(
    sample: TuningSample, hashing: CrossPolytope, target_recall: float
) -> Iterator[ProbePlan]:
    """Yield the plan with the fewest probes that reaches ``target_recall`` for each table count, largest first.

    Smaller table counts are only considered if they reach the target within the probe depth ranked for all tables.
    """
    depth = 1
    neighbour_buckets = hashing.buckets(sample.neighbours)
    while True:
        probes = hashing.probes(sample.queries, depth)
        hit_counts = np.zeros(probes.shape[1:], np.int64)
        for query_idx, query_probes in enumerate(probes):
            is_hit = (
                query_probes == neighbour_buckets[sample.near == query_idx, :, None]
            )
            hit_counts += np.logical_or.accumulate(
                np.logical_or.accumulate(is_hit, axis=1), axis=2
            ).sum(axis=0)
        meets_recall = hit_counts >= target_recall * len(neighbour_buckets)
        if meets_recall[-1, -1] or depth >= 1 << hashing.bits:
            break
        depth = min(4 * depth, 1 << hashing.bits)

    sorted_buckets = np.sort(hashing.buckets(sample.others), axis=None)
    candidate_counts = (
        np.searchsorted(sorted_buckets, probes, "right")
        - np.searchsorted(sorted_buckets, probes)
    ).mean(axis=0) * sample.weight
    meets_recall[-1, -1] = True
    for last_table in np.flatnonzero(meets_recall[:, -1])[::-1]:
        n_tables = int(last_table) + 1
        n_probes = int(meets_recall[last_table].argmax()) + 1
        yield ProbePlan(
            replace(hashing, n_tables=n_tables),
            n_probes,
            float(candidate_counts[:n_tables, :n_probes].sum()),
        )
