"""Approximate nearest neighbour search by inner product, using cross-polytope LSH (see ``cross_polytope``).

Every vector is hashed to one bucket per table. Buckets are partitioned into cells sized for one task, and oversized
cells are split by a salt (the ``lane`` columns). A query is sent to the cells of the buckets it probes and scored
exactly against the vectors in those buckets. Each cell emits only the query's top matches.

The best bucket granularity and probe count depend on the data, so they are tuned: a bounded sample of queries is
compared with all vectors, and ``probe_plan`` finds the cheapest plan that reaches the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pricedesk.llm.arrays import (
    HASH_MULTIPLIER,
    list_array,
    parent_indices,
    run_offsets,
)
from pricedesk.llm.cross_polytope import CrossPolytope
from pricedesk.llm.probe_plan import TuningSample, find_cheapest_plan
from pricedesk.workspace import Store, materialize, scratch_tables

_MATCHES = "query_id long, vec_ids array<long>, scores array<double>"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_ELEMENTS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding ``k`` neighbours, with probes tuned to reach ``recall`` on ``sample_queries`` queries.

    At most ``n_tables`` hash tables are used, each of which shuffles the vectors once. ``bucket_rows`` is the
    approximate lower bound on average bucket size, and bucket sizes are estimated from ``sample_vectors`` vectors.
    Each task holds about ``cell_rows`` vectors and queries.
    """

    k: int = 20
    recall: float = 0.96
    sample_queries: int = 256
    sample_vectors: int = 2048
    n_tables: int = 4
    bucket_rows: int = 32
    cell_rows: int = 8192


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top ``k`` vectors by inner product.

    Both inputs have (vec_id, embedding); other columns are ignored. A vector with the query's own id is excluded.
    Scores are exact in double precision, ranks start at 1, and ties go to the smaller id. If a query's buckets hold
    fewer than ``k`` candidates, its probe count doubles until it has enough or every bucket has been probed.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or non-finite component.
    Shorter vectors are zero-padded. Rows that share an id are deduplicated, keeping the highest score.
    If either input is empty, so is the result.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_vectors, dimension, max_norm = vectors.agg(
        F.count("*"), F.max(F.size("embedding")), F.max("norm")
    ).first()
    query_sample = _sample_rows(queries, config.sample_queries)
    if not n_vectors or not len(query_sample):
        return spark.createDataFrame([], _RESULT_SCHEMA)
    max_bits = max(1, math.ceil(math.log2(n_vectors / config.bucket_rows)))
    finest_lsh = CrossPolytope(dimension, max_norm, max_bits, config.n_tables)
    sample = draw_sample(vectors, n_vectors, query_sample, dimension, config)
    lsh, n_probes, _ = find_cheapest_plan(sample, finest_lsh, config.recall)

    n_buckets = 1 << lsh.bits
    n_cells = math.ceil(n_vectors * lsh.n_tables / config.cell_rows)
    indexed_vectors = _into_cells(
        vectors, lsh.buckets, dimension, lsh.n_tables, n_cells
    )
    results = []
    with scratch_tables(spark) as store:
        while not results or not queries.isEmpty():
            probe_fn = partial(lsh.probes, n_probes=n_probes)
            probes = _into_cells(
                queries, probe_fn, dimension, lsh.n_tables * n_probes, n_cells
            )
            matches = materialize(
                _search_cells(indexed_vectors, probes, dimension, config, store)
            )
            if n_probes >= n_buckets:
                results.append(matches)
                break
            results.append(matches.filter(F.size("vec_ids") >= config.k))
            queries = store(
                queries.join(
                    results[-1].selectExpr("query_id as vec_id"), "vec_id", "left_anti"
                )
            )
            n_probes = min(2 * n_probes, n_buckets)
    ranked = reduce(DataFrame.union, results).select(
        "query_id", F.posexplode(F.arrays_zip("vec_ids", "scores"))
    )
    return ranked.selectExpr(
        "query_id", "pos + 1 as rank", "col.vec_ids as vec_id", "col.scores as score"
    )


def draw_sample(
    vectors: DataFrame,
    n_vectors: int,
    query_sample: pa.Table,
    dimension: int,
    config: SearchConfig,
) -> TuningSample:
    """Return the exact neighbours of the sampled queries, plus ``sample_vectors`` vectors sampled by id hash."""
    queries = _to_matrix(query_sample["embedding"], dimension)
    query_ids = query_sample["vec_id"].to_numpy()
    min_scores = np.full(len(queries), -np.inf)

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            candidates = _to_matrix(batch["embedding"], dimension)
            ids = batch["vec_id"].to_numpy()
            query_idx, vec_idx, scores = _find_top_k_pairs(
                queries, query_ids, min_scores, candidates, ids, config.k
            )
            yield batch.take(vec_idx).append_column(
                "query", pa.array(query_idx)
            ).append_column("score", pa.array(scores))

    embeddings = vectors.select("vec_id", "embedding")
    nearest = embeddings.mapInArrow(
        find_exact_neighbours, f"{embeddings.schema.toDDL()}, query long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    ground_truth = (
        nearest.withColumn("rank", rank).filter(F.col("rank") <= config.k).toArrow()
    )
    neighbours = _to_matrix(ground_truth["embedding"], dimension)
    vec_sample = _to_matrix(
        _sample_rows(vectors, config.sample_vectors)["embedding"], dimension
    )
    return TuningSample(
        queries,
        neighbours,
        ground_truth["query"].to_numpy(),
        vec_sample,
        n_vectors / len(vec_sample),
    )


def _sample_rows(rows: DataFrame, count: int) -> pa.Table:
    return (
        rows.orderBy(F.xxhash64("vec_id", F.lit(count)), "embedding")
        .limit(count)
        .toArrow()
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return (vec_id, embedding, norm) for rows with a non-null id and a positive, finite norm."""
    norm = F.aggregate("embedding", F.lit(0.0), F.hypot).alias("norm")
    with_norm = rows.select(F.col("vec_id").cast("long"), "embedding", norm)
    return with_norm.filter(
        F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )


def _into_cells(
    rows: DataFrame, buckets_of: Callable, dimension: int, n_buckets: int, n_cells: int
) -> DataFrame:
    """Return (vec_id, embedding, cell, buckets), replicating each row to the cells of its ``n_buckets`` buckets.

    Within a cell, buckets are identified by a 16-bit hash. On a rare collision, the buckets are searched as one.
    """
    rows_per_block = max(1, _ELEMENTS_PER_BLOCK // max(n_buckets, 4 * dimension))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_block):
                block = batch.slice(start, rows_per_block)
                buckets = buckets_of(_to_matrix(block["embedding"], dimension)).reshape(
                    len(block), -1
                )
                hashes = (
                    buckets.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(16)
                ).view(np.int64)
                buckets, cells = (hashes >> 32).astype(np.int16), hashes % n_cells
                cell_order, row_idx = np.argsort(cells, axis=1), np.repeat(
                    np.arange(len(block)), buckets.shape[1]
                )
                buckets, cells = (
                    np.take_along_axis(array, cell_order, axis=1).ravel()
                    for array in (buckets, cells)
                )
                offsets = run_offsets(row_idx, cells)
                with_cells = block.take(row_idx[offsets[:-1]]).append_column(
                    "cell", pa.array(cells[offsets[:-1]])
                )
                yield with_cells.append_column("buckets", list_array(buckets, offsets))

    embeddings = rows.select("vec_id", "embedding")
    return embeddings.mapInArrow(
        assign_cells, f"{embeddings.schema.toDDL()}, cell long, buckets array<short>"
    )


def _search_cells(
    vectors: DataFrame,
    probes: DataFrame,
    dimension: int,
    config: SearchConfig,
    store: Store,
) -> DataFrame:
    """Return each query's top matches. Within a cell, every vector salt is paired with every query salt."""
    n_salts = F.ceil(F.count("*") / (1.5 * config.cell_rows))
    vec_salt_counts = vectors.groupBy("cell").agg(n_salts.alias("member_lanes"))
    salt_counts = store(
        vec_salt_counts.join(
            probes.groupBy("cell").agg(n_salts.alias("query_lanes")), "cell"
        )
    )

    def group_by_tile(rows: DataFrame, side: str, other: str) -> GroupedData:
        return (
            rows.join(salt_counts, "cell")
            .withColumn(
                f"{side}_lane",
                F.pmod(F.xxhash64("vec_id", "embedding"), f"{side}_lanes"),
            )
            .withColumn(
                f"{other}_lane",
                F.explode(
                    F.sequence(F.lit(0).cast("long"), F.col(f"{other}_lanes") - 1)
                ),
            )
            .select(
                "cell", "member_lane", "query_lane", "vec_id", "embedding", "buckets"
            )
            .groupBy("cell", "member_lane", "query_lane")
        )

    def search_tile(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _search_tile(
                    vector_table.sort_by("vec_id"), query_table, dimension, config.k
                )
            ]
        )

    cogrouped = group_by_tile(vectors, "member", "query").cogroup(
        group_by_tile(probes, "query", "member")
    )
    matches = (
        cogrouped.applyInArrow(search_tile, _MATCHES)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
    )
    return matches.mapInArrow(partial(_merge, k=config.k), _MATCHES)


def _search_tile(
    vector_table: pa.Table, query_table: pa.Table, dimension: int, k: int
) -> pa.RecordBatch:
    """Search each bucket, periodically raising each query's pruning threshold to its current k-th best score."""
    vectors = _to_matrix(vector_table["embedding"], dimension)
    vec_ids = vector_table["vec_id"].to_numpy()
    queries = _to_matrix(query_table["embedding"], dimension)
    query_ids = query_table["vec_id"].to_numpy()
    bucket_index = _group_by_bucket(vector_table)
    min_scores = np.full(len(queries), -np.inf)
    matches = [(query_ids[:0], vec_ids[:0], min_scores[:0])]
    n_new = 0
    for bucket, query_rows in _group_by_bucket(query_table).items():
        if (vec_rows := bucket_index.get(bucket)) is None:
            continue
        query_args = queries[query_rows], query_ids[query_rows], min_scores[query_rows]
        query_idx, vec_idx, pair_scores = _find_top_k_pairs(
            *query_args, vectors[vec_rows], vec_ids[vec_rows], k
        )
        matches.append((query_rows[query_idx], vec_ids[vec_rows[vec_idx]], pair_scores))
        if (n_new := n_new + len(query_idx)) > 2 * k * len(queries):
            rows, match_ids, scores, ranks = _rank_matches(
                *map(np.concatenate, zip(*matches)), k
            )
            min_scores[rows[ranks == k - 1]] = scores[ranks == k - 1]
            matches, n_new = [(rows, match_ids, scores)], 0
    rows, match_ids, scores = map(np.concatenate, zip(*matches))
    return _build_top_k_batch(query_ids[rows], match_ids, scores, k)


def _find_top_k_pairs(
    queries: np.ndarray,
    query_ids: np.ndarray,
    min_scores: np.ndarray,
    vectors: np.ndarray,
    vec_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of each query's top ``k`` distinct ids.

    Self-matches and scores below the query's minimum are excluded. ``vectors`` must be sorted by id.
    """
    offsets, matches = run_offsets(vec_ids), []
    block_size = max(1, _ELEMENTS_PER_BLOCK // len(vectors))
    for start in range(0, len(queries), block_size):
        block = slice(start, start + block_size)
        # Unlike a matrix product, einsum sums every pair in the same order, so equal vectors get identical scores.
        scores = np.einsum("qd,md->qm", queries[block], vectors)
        if len(offsets) <= len(vectors):
            scores = np.maximum.reduceat(scores, offsets[:-1], axis=1)
        mask = (scores >= min_scores[block, None]) & (
            query_ids[block, None] != vec_ids[offsets[:-1]]
        )
        if len(rows_over_k := np.flatnonzero(mask.sum(axis=1) > k)):
            mask[rows_over_k] &= _top_k_mask(
                np.where(mask[rows_over_k], scores[rows_over_k], -np.inf), k
            )
        query_idx, run_idx = np.nonzero(mask)
        matches.append(
            (start + query_idx, offsets[run_idx], scores[query_idx, run_idx])
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` largest scores in each row, breaking ties by lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = scores == kth_score
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def _rank_matches(
    queries: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return (query, vec_id, score, zero-based rank) arrays of each query's top ``k`` distinct matches, best first."""
    pairs = pa.table({"query": queries, "vec_id": vec_ids, "score": scores})
    pairs = pairs.group_by(["query", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    pairs = pairs.sort_by(
        [("query", "ascending"), ("score_max", "descending"), ("vec_id", "ascending")]
    )
    queries, vec_ids, scores = (
        pairs[name].to_numpy() for name in ("query", "vec_id", "score_max")
    )
    offsets = run_offsets(queries)
    ranks = np.arange(len(pairs)) - offsets[parent_indices(offsets)]
    return tuple(column[ranks < k] for column in (queries, vec_ids, scores, ranks))


def _build_top_k_batch(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Build a batch with one row per query, sorted by id, holding its top ``k`` distinct matches."""
    query_ids, vec_ids, scores, _ = _rank_matches(query_ids, vec_ids, scores, k)
    offsets = run_offsets(query_ids)
    columns = [
        query_ids[offsets[:-1]],
        list_array(vec_ids, offsets),
        list_array(scores, offsets),
    ]
    return pa.record_batch(columns, names=["query_id", "vec_ids", "scores"])


def _merge(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge rows sorted by query into one row per query, buffering only one row between batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*(row.cast(batch.schema) for row in pending), batch])
        query_ids = np.repeat(
            rows["query_id"].to_numpy(), rows["vec_ids"].value_lengths().to_numpy()
        )
        top_k = _build_top_k_batch(
            query_ids, rows["vec_ids"].flatten(), rows["scores"].flatten(), k
        )
        yield top_k.slice(0, len(top_k) - 1)
        pending = [top_k.slice(len(top_k) - 1)]
    yield from pending


def _group_by_bucket(rows: pa.Table) -> dict[int, np.ndarray]:
    lists = rows["buckets"].combine_chunks()
    buckets = lists.flatten().to_numpy()
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    return dict(
        zip(
            buckets[order[offsets[:-1]]],
            np.split(lists.value_parent_indices().to_numpy()[order], offsets[1:-1]),
        )
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to rows of a float64 matrix, zero-padded or truncated to ``dimension``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return np.ascontiguousarray(matrix[:, :dimension])
