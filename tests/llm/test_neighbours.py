"""Test cross-polytope LSH, and check nearest neighbour search against brute-force inner products."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from pricedesk.llm import neighbours
from pricedesk.llm.cross_polytope import CrossPolytope, hadamard_transform
from pricedesk.llm.neighbours import SearchConfig, draw_sample, find_nearest_neighbours
from pricedesk.llm.probe_plan import find_cheapest_plan, plans
from pricedesk.llm.queries import embedding_neighbours
from tests.comparing import assert_rows
from tests.llm.corpora import read_stored_rows, with_clashing_columns


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def compute_recall(result_df, rows, query_stride, k=20):
    """Return mean recall@k, asserting that every query has k exact scores in descending order."""
    ids, vectors = map(np.array, zip(*rows))
    by_query = result_df.toPandas().sort_values("rank").groupby("query_id")
    recalls = []
    assert set(by_query.groups) == set(ids[ids % query_stride == 0])
    for query_id, top_k in by_query:
        scores = dict(zip(ids, vectors @ vectors[ids == query_id][0]))
        del scores[query_id]
        assert (
            list(top_k["rank"]) == list(range(1, k + 1))
            and top_k.score.is_monotonic_decreasing
            and top_k.vec_id.is_unique
        )
        assert list(top_k.score) == pytest.approx(
            [scores[vec_id] for vec_id in top_k.vec_id], rel=1e-12
        )
        recalls.append(
            np.isin(sorted(scores, key=scores.get)[-k:], top_k.vec_id).mean()
        )
    return np.mean(recalls)


def generate_clustered_vectors(count, n_centres, cluster_std):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(n_centres, 24))
    vectors = centres[rng.integers(n_centres, size=count)] + rng.normal(
        0, cluster_std, (count, 24)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_points(spark, points):
    rows = list(enumerate(points.tolist()))
    query_table = pa.table(list(zip(*rows[:50])), names=["vec_id", "embedding"])
    return draw_sample(table(spark, rows), len(rows), query_table, 24, SearchConfig())


def test_hadamard_transform_matches_matrix_product():
    columns = np.random.default_rng(0).normal(size=(16, 3))
    assert hadamard_transform(columns) == pytest.approx(
        reduce(np.kron, [[[1, 1], [1, -1]]] * 4) @ columns / 4
    )


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    vectors = generate_clustered_vectors(50, 50, 1)
    lsh = CrossPolytope(24, 1.0, bits=9, n_tables=2)
    probes = lsh.probes(vectors * 7, 1 << 9)
    assert np.array_equal(probes[:, :, 0], lsh.buckets(vectors))
    assert np.array_equal(probes[:, :, :10], lsh.probes(vectors, 10))
    assert len(np.unique(probes[0])) == len(np.unique(probes)) == 2 << 9


def test_clustered_vectors_need_few_probes(spark):
    all_tables_plan = next(
        plans(
            sample_points(spark, generate_clustered_vectors(3000, 60, 0.1)),
            CrossPolytope(24, 1.0, 8, 4),
            0.96,
        )
    )
    assert all_tables_plan.hashing.n_tables == 4 and all_tables_plan.n_probes <= 3


def test_plan_estimates_inner_product_count_and_costs_less_than_coarse_buckets(spark):
    points = generate_clustered_vectors(4000, 4000, 1)
    sample = sample_points(spark, points)
    plan, coarse_plan = (
        find_cheapest_plan(sample, CrossPolytope(24, 1.0, bits, 4), 0.96)
        for bits in (7, 4)
    )
    probes = plan.hashing.probes(sample.queries, plan.n_probes)
    buckets = plan.hashing.buckets(points)
    assert plan.products == pytest.approx(
        np.mean([np.isin(buckets, query_probes).sum() for query_probes in probes]),
        rel=0.05,
    )
    assert plan.work < 0.8 * coarse_plan.work and plan.products < 0.5 * len(points)


def test_neighbours_match_hand_computed_results(spark):
    rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        *[(2, [2.0, 1.0])] * 2,
        (4, [-1.0]),
        (4, [-3.0]),
        (5, [0.0, 9.0]),
    ]
    rows += [
        (None, [5.0, 5.0]),
        (6, None),
        (7, []),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
    ]
    vectors_df = table(spark, [*rows, (11, [math.inf, 1.0])])
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id not in (3, 4, 5)")
    )
    expected = [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 5, 0.0), (1, 4, 4, -1.0)]
    assert_rows(
        result_df,
        [*expected, (2, 1, 5, 9.0), (2, 2, 3, 5.0), (2, 3, 1, 2.0), (2, 4, 4, -2.0)],
    )


@pytest.mark.parametrize("kind", ["float", "double"])
def test_excludes_invalid_vectors_from_queries_and_candidates(spark, kind):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [-0.0, -0.0],
        [None, 1.0],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = list(enumerate([[-1.0, -2.0], [0.0, 0.5], *invalid]))
    vectors_df = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
    assert_rows(
        find_nearest_neighbours(vectors_df, vectors_df),
        [(0, 1, 1, -1.0), (1, 1, 0, -1.0)],
    )


def test_breaks_ties_by_smallest_id_in_skewed_bucket(spark):
    points = generate_clustered_vectors(900, 900, 1)
    points[::3] = points[0]
    vectors_df = table(spark, enumerate(points.tolist()))
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 3 = 0"),
        SearchConfig(k=3, bucket_rows=16, cell_rows=64),
    )
    expected = [
        (query_id, rank, neighbour_id)
        for query_id in range(0, 900, 3)
        for rank, neighbour_id in enumerate(
            [vec_id for vec_id in (0, 3, 6, 9) if vec_id != query_id][:3], 1
        )
    ]
    assert_rows(result_df.drop("score"), expected)


def test_recall_with_widely_varying_vector_norms(spark):
    points = generate_clustered_vectors(4000, 40, 0.6) * np.random.default_rng(
        1
    ).lognormal(0, 0.7, (4000, 1))
    rows = list(enumerate(points.tolist()))
    vectors_df = table(spark, rows)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        SearchConfig(sample_queries=64, bucket_rows=32),
    )
    assert compute_recall(result_df, rows, 10) >= 0.9


def test_query_with_too_few_candidates_probes_more_buckets(spark, monkeypatch):
    rows = list(enumerate(generate_clustered_vectors(200, 200, 1).tolist()))
    probe_counts = []
    into_cells = neighbours._into_cells
    monkeypatch.setattr(
        neighbours,
        "_into_cells",
        lambda *args: probe_counts.append(args[3]) or into_cells(*args),
    )
    vectors_df = table(spark, rows)
    sparse_config = SearchConfig(recall=0.01, n_tables=1, bucket_rows=8)
    assert (
        compute_recall(
            find_nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 10 = 0"), sparse_config
            ),
            rows,
            10,
        )
        > 0.2
    )
    assert probe_counts[1:4] == [1, 2, 4] and max(probe_counts) < 32


def test_empty_input_or_single_vector_returns_no_neighbours(spark):
    empty_df = table(spark, [])
    single_df = table(spark, [(1, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert find_nearest_neighbours(vectors_df, queries_df).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_embedding_neighbours_schema_and_recall(spark, data_root, scale):
    data_dir = str(data_root / scale)
    result_df = embedding_neighbours(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result_df,
            read_stored_rows(data_dir, "embeddings", "vec_id", "embedding"),
            20,
        )
        >= 0.9
    )
