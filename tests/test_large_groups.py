"""Tests that operators for large groups and long chains match their naive implementations."""

import re
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from itertools import combinations, count
from random import Random

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from pricedesk.operators import graphs, markets, mirrors, sheets, skew
from pricedesk.operators.book import price_versions, valid_prices
from pricedesk.operators.mirrors import find_mirrored_feed_groups
from pricedesk.operators.sheet_history import sheet_price_series
from pricedesk.operators.sieve import apply_bloom_filter
from pricedesk.plans.pages.audits import approx_distinct_links
from pricedesk.plans.prices.markets import approx_price_quantiles
from pricedesk.sources.tables import read_table
from pricedesk.workspace import materialize
from tests import builders as b
from tests.brute_force import group_rows
from tests.comparing import assert_rows, assert_same_table, collect_sorted_rows, stated
from tests.faults import fail_first_task_attempt


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def shuffle_partitions_conf(n_partitions: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_range_segments_are_balanced_for_single_key_and_timestamp(spark, settings):
    settings(shuffle_partitions_conf(10))
    df = spark.range(10_000).selectExpr("1 key", "0 time", "id")
    sizes = collect_sorted_rows(
        skew.with_range_segments(df, ["key"], ["time", "id"])
        .groupBy("stretch")
        .count(),
        "count",
    )
    assert len(sizes) == 10 and max(sizes) < (2000,)


@pytest.mark.parametrize(
    "how, crowded_key", [("inner", "1"), ("left", "1"), ("left", "null")]
)
def test_adaptive_salted_join_spreads_duplicate_rows_across_partitions(
    spark, settings, how, crowded_key
):
    settings(
        shuffle_partitions_conf(32) | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    left_df = spark.range(0, 6000, 1, 20).selectExpr(
        f"if(id % 3 = 0, {crowded_key}, id) key"
    )
    right_df = spark.range(10_000).selectExpr("id div 2 key", "id value")
    joined_df = skew.adaptive_salted_join(left_df, right_df, "key", how, lane_rows=100)
    assert_rows(joined_df, collect_sorted_rows(left_df.join(right_df, "key", how)))
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 8


@pytest.mark.parametrize("crowded_key", ["1", "null"])
def test_lookup_spreads_hot_key_across_partitions(spark, settings, crowded_key):
    df = spark.range(6000).selectExpr("id", f"if(id % 3 = 0, {crowded_key}, id) key")
    lookup_df = spark.range(5000).selectExpr("id key", "-id value")
    assert skew.is_broadcastable(lookup_df)
    settings(
        shuffle_partitions_conf(32) | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    joined_df = skew.look_up(df, lookup_df, "key", "id")
    assert_rows(joined_df, collect_sorted_rows(df.join(lookup_df, "key", "left")))
    assert max(
        collect_sorted_rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (6000 / 16,)


@pytest.mark.parametrize("n_stretches", [1, 7, 300])
def test_with_previous_row_matches_lag(spark, settings, n_stretches):
    settings(shuffle_partitions_conf(n_stretches))
    df = spark.range(500).select(
        "id",
        (F.pmod(F.hash("id"), 9) < 7).alias("key"),
        F.nullif(F.col("id") % 3, F.lit(0)).alias("v"),
    )
    result = skew.with_previous_row(df, ["key"], ["id"], ["v"])
    expected = df.withColumn(
        "previous", F.lag(F.struct("v")).over(Window.partitionBy("key").orderBy("id"))
    )
    assert sorted(result.collect()) == sorted(expected.collect())


def test_price_versions_are_unchanged_when_keys_span_many_segments(
    spark, odd_dir, settings
):
    settings(shuffle_partitions_conf(60))
    result = price_versions(read_table(spark, odd_dir, "price_history"))
    assert_same_table(result, stated("price_versions", odd_dir))


def test_with_previous_row_is_correct_after_task_retries(spark, settings):
    settings(shuffle_partitions_conf(5))
    df = spark.range(1000).withColumn("key", F.lit(1))
    result = skew.with_previous_row(
        fail_first_task_attempt(df), ["key"], ["id"], ["id"]
    )
    assert_rows(
        result.selectExpr("id", "previous.id as before"),
        [(0, None), *((n, n - 1) for n in range(1, 1000))],
    )


def test_exact_median_is_exact_with_low_sketch_accuracy(spark):
    rng = Random(3)
    groups = {
        size: [rng.random() for _ in range(size)]
        for size in (1, 2, 3, 4, 51, 20_000, 20_001)
    }
    groups[0] = [1.0] * 5000 + [9.0] * 5000
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key int, v double",
    )
    result = collect_sorted_rows(skew.exact_median(df, ["key"], "v", accuracy=50))
    assert result == sorted(
        (key, statistics.median(values)) for key, values in groups.items()
    )


def test_select_price_columns_preserves_all_rows_of_large_sheet(spark):
    weeks = spark.range(3, 300_000, 7).selectExpr(
        "1L sheet_id", "int(id) row_idx", "explode(array(0, 3, 4)) col_idx"
    )
    cells = b.make_dataframe(spark, "sheet_cells", b.sheet_cells(1, b.SHEET[:3])).union(
        weeks.withColumn("text", F.lit("5"))
    )
    result = sheets.select_price_columns(
        cells, sheets.locate_price_column(cells, ["sheet_id"]), ["sheet_id"]
    )
    assert result.filter(
        "label = '5' and low_text = '5' and high_text = '5'"
    ).count() == len(range(3, 300_000, 7))


def test_price_series_of_large_sheet_is_spread_across_partitions(spark, settings):
    settings(shuffle_partitions_conf(32))
    headers = [
        (1, row, col, text)
        for row, names in enumerate(b.SHEET[:3])
        for col, text in enumerate(names)
        if text
    ]
    weeks = spark.range(3, 300_000, 29).selectExpr(
        "1L sheet_id",
        "int(id) row_idx",
        "inline(array((0, '2023-01-06'), (3, '5'), (4, '7')))",
    )
    cells = spark.createDataFrame(
        headers, "sheet_id long, row_idx int, col_idx int, text string"
    ).union(weeks)
    series = sheet_price_series(
        spark.sql("SELECT 1L sheet_id, 1L feed_id, date'2023-01-09' run_date"), cells
    )
    assert_rows(
        series.select("row_idx", "mean"), [(row, 6.0) for row in range(3, 300_000, 29)]
    )
    assert max_partition_share(series) < 1 / 6


def test_resolve_chains_follows_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node + 1) for node in range(1025)]
    cycles = [
        (size * 10_000 + i, size * 10_000 + (i + 1) % size)
        for size in (1, 2, 3, 64)
        for i in range(size)
    ]
    cycles += [(-node, -node + 1) for node in range(2, 50)] + [(-1, 30_000)]
    result = graphs.resolve_chains(
        spark.createDataFrame([*chain, *cycles, (5000, None)], "node int, next int")
    )
    expected = [(node, 1025, 1025 - node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert_rows(result, [*expected, (5000, 5000, 0)])


@pytest.mark.parametrize("words, most_others", [(1 << 20, 0), (256, 200), (1, 9000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_others
):
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 10).selectExpr("int(id) id")
    retained_ids = {
        row_id
        for (row_id,) in apply_bloom_filter(
            df, keys_df, "id", F.col("id") == 7, words
        ).collect()
    }
    assert (
        retained_ids >= {7, *range(0, 10_000, 10)}
        and len(retained_ids) <= 1001 + most_others
    )


def test_merge_connected_groups_finds_connected_components(spark):
    rng = Random(5)
    path = rng.sample(range(150), 150)
    edges = [*zip(path, path[1:]), *((399, leaf) for leaf in range(300, 399))]
    edges += [(rng.randrange(150, 300), rng.randrange(150, 300)) for _ in range(70)]
    members = spark.range(400).selectExpr("id node", "id group")
    result = graphs.merge_connected_groups(
        members, spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_rows(
        result,
        [
            (node, min(group))
            for node, group in connected_components(range(400), edges).items()
        ],
    )


def test_finds_mirrors_when_min_feed_id_of_every_shared_curve_is_unrelated(spark):
    rng = Random(11)
    ids = count()
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(12)]
    quotes = {
        feed: {(day, rng.randrange(1, 6)) for day in days} for feed in range(20, 80)
    }
    quotes |= {feed: {(days[feed], 9)} for feed in range(12)} | {
        feed: {(day, 9) for day in days} for feed in (98, 99)
    }
    rows = [
        b.price_entry(next(ids), day, float(price), ordinal, feed)
        for feed, curve in quotes.items()
        for day, price in curve
        for ordinal in range(3)
    ]
    groups = connected_components(
        quotes,
        [
            pair
            for pair in combinations(quotes, 2)
            if len(quotes[pair[0]] & quotes[pair[1]]) >= 6
        ],
    )
    assert groups[99] == {98, 99} and max(map(len, groups.values())) > 5
    result = find_mirrored_feed_groups(
        b.make_dataframe(spark, "price_history", rows), min_days=6
    )
    assert_rows(
        result, [(feed, min(group), len(group)) for feed, group in groups.items()]
    )


def test_mirror_group_missed_by_first_pass_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    ids = count()
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(12)]
    feeds = list(enumerate(combinations(days, 9)))
    rows = [
        b.price_entry(next(ids), day, 9.0, ordinal, feed)
        for feed, feed_days in feeds
        for day in feed_days
        for ordinal in range(3)
    ]
    candidate_counts = []
    original_verify = mirrors._verified

    def verify_except_first_pass(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(
            candidates if len(candidate_counts) > 1 else candidates.limit(0), *args
        )

    monkeypatch.setattr(mirrors, "_verified", verify_except_first_pass)
    result = find_mirrored_feed_groups(
        b.make_dataframe(spark, "price_history", rows), min_days=6
    )
    assert_rows(result, [(feed, 0, len(feeds)) for feed, _ in feeds])
    assert sum(candidate_counts) < 12 * len(feeds)


def make_price_book(spark, quotes: dict):
    """Build a price history DataFrame with one flat curve per (day offset, price) pair of each feed."""
    ids = count()
    rows = [
        b.price_entry(
            next(ids),
            date(2023, 1, 1) + timedelta(days=day),
            float(price),
            ordinal,
            feed,
        )
        for feed, curves in quotes.items()
        for day, price in curves
        for ordinal in range(3)
    ]
    return b.make_dataframe(spark, "price_history", rows)


def test_mirror_detection_prunes_coincidental_matches_and_does_not_broadcast_curves(
    spark, monkeypatch
):
    # Any two of the first 49 feeds have the same price on at most one day.
    quotes = {
        feed: {(day, 1 + (feed // 7 * day + feed) % 7) for day in range(7)}
        for feed in range(49)
    }
    quotes[49] = {(day, price) for day, price in quotes[48] if day}
    plans = []
    candidate_counts = []
    original_init = DataFrameWriter.__init__
    original_verify = mirrors._verified

    def record_plan_and_init(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_plan_and_init)
    monkeypatch.setattr(mirrors, "_verified", count_and_verify)
    result = find_mirrored_feed_groups(make_price_book(spark, quotes), min_days=6)
    assert_rows(result, [(feed, min(feed, 48), 1 + (feed >= 48)) for feed in quotes])
    assert not re.findall(
        r"BroadcastHashJoin.*\b(curve|run_date|digest|of_a|lane)#\d+[],]",
        "\n".join(plans),
    )
    assert candidate_counts[0] <= 4 * len(quotes) and candidate_counts[-1] <= 1


def test_final_pass_alone_finds_all_mirrors_across_frequent_and_rare_curves(
    spark, monkeypatch
):
    rng = Random(5)
    quotes = {
        feed: {(day, rng.choice([1, 1, 1, 2, 3, 4, 5, 6])) for day in range(12)}
        for feed in range(60)
    }
    edges = [
        pair
        for pair in combinations(quotes, 2)
        if len(quotes[pair[0]] & quotes[pair[1]]) >= 6
    ]
    groups = connected_components(quotes, edges)
    assert len(edges) > 20 and len(set(map(min, groups.values()))) > 10
    monkeypatch.setattr(mirrors, "_CROWD", 10)
    monkeypatch.setattr(mirrors, "_FEW_PARTNERS", 0)
    result = find_mirrored_feed_groups(make_price_book(spark, quotes), min_days=6)
    assert_rows(
        result, [(feed, min(group), len(group)) for feed, group in groups.items()]
    )


def test_salted_join_does_not_broadcast_replicated_side(spark):
    right_df = materialize(spark.range(10).withColumnRenamed("id", "key"))
    joined_df = skew.salted_join(
        spark.range(100).withColumn("key", F.col("id") % 20), right_df, ["key"], "id"
    )
    assert sorted(joined_df.collect()) == sorted(
        (row_id % 20, row_id) for row_id in range(100) if row_id % 20 < 10
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_splitting_hub_into_blocks_does_not_drop_or_duplicate_pairs(spark, sample_dir):
    prices = valid_prices(read_table(spark, sample_dir, "price_history"))
    feeds = read_table(spark, sample_dir, "feeds")
    expected = stated("feed_correlations", sample_dir)
    assert_same_table(markets.feed_correlations(prices, feeds, block_size=2), expected)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = group_rows(
        stated("valid_prices", data_dir).to_pylist(), "month", "ordinal"
    )
    result = approx_price_quantiles(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        prices = sorted(entry["price"] for entry in groups[row.month, row.ordinal])
        assert row.n == len(prices)
        for name, quantile in markets.QUANTILES.items():
            ranks = range(
                bisect_left(prices, row[name]) + 1, bisect_right(prices, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * row.n) <= 0.001 * row.n + 1 for rank in ranks
            )


def test_approx_distinct_links_is_within_tolerance(spark, data_dir):
    expected = collect_sorted_rows(stated("exact_distinct_links", data_dir))
    result = collect_sorted_rows(approx_distinct_links(spark, data_dir))
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    assert all(
        abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for estimate, exact in zip(result, expected)
    )
