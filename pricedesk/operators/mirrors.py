"""Feeds that republish one another's prices.

Two feeds are linked if their whole forward curves are equal on enough days. Listing all pairs that share
a curve would be quadratic in the size of a group of copies, so the groups are found in steps that lose
no link:

1. Feeds that share exactly the same curves are one group, and only one of them takes further part.
2. Each feed is spared its most crowded curves in matching, fewer than make a link. Any two linked feeds still meet
   on one of the others (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006).
3. The feeds that meet on a curve face one of them only, and each is compared with the few that it faces most often.
   This joins up a group of near copies with few comparisons per member.
4. While many pairs are left, each group on a curve sends one member, another each time, to be compared with that
   of one other group, and linked groups merge.
5. Feeds that are still in different groups are compared directly, if they meet often enough to be linked.

Tables of curves grow with the price book and compress very well, so none of them is left to be broadcast.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.operators.book import valid_prices
from pricedesk.operators.graphs import merge_connected_groups
from pricedesk.operators.series import CURVE_COLUMNS, build_forward_curves
from pricedesk.operators.skew import (
    SALT_BUCKETS,
    salted_join,
    force_shuffle_join,
    adaptive_salted_join,
    with_group_stats,
)
from pricedesk.workspace import Store, materialize, scratch_tables

# With no more pairs than this for each feed on a contested curve, all of them are compared at once.
_SMALL_PAIR_COUNT = 4
# With how many others a feed is compared in each step but the last.
_FEW_PARTNERS = 4
# A curve of more feeds than this is crowded. In joins, a curve gets a lane for each such number of feeds.
_CROWD = 128


def find_mirrored_feed_groups(history: DataFrame, min_days: int = 20) -> DataFrame:
    """For every feed in the price book, the least feed and the size of its group of mirrors."""
    with scratch_tables(history.sparkSession) as store:
        members = _find_connected_components(
            store(_build_signatures(history, min_days, store)), min_days, store
        )
    feeds = (
        history.select("feed_id")
        .distinct()
        .join(members.withColumnRenamed("node", "feed_id"), "feed_id", "left")
    )
    grouped = feeds.select("feed_id", F.coalesce("group", "feed_id").alias("group_id"))
    sized = with_group_stats(grouped, ["group_id"], "feed_id")
    return sized.select(
        "feed_id", "group_id", F.col("size").cast("int").alias("group_size")
    )


def _build_signatures(history: DataFrame, min_days: int, store: Store) -> DataFrame:
    """Per feed, the ``curves`` that some other feed shows on the same day, rarest first, and their ``digest``.

    A feed has one curve a day, so the day and the least feed that shows a curve ``name`` it exactly. Its ``size`` is
    the number of feeds that show it.
    """
    whole_curves = store(build_forward_curves(valid_prices(history)).dropna())
    curves = with_group_stats(whole_curves, ["run_date", *CURVE_COLUMNS], "feed_id")
    name = F.concat_ws(":", F.unix_date("run_date"), "least").alias("name")
    return (
        curves.filter("size > 1")
        .groupBy("feed_id")
        .agg(F.sort_array(F.collect_list(F.struct("size", name))).alias("curves"))
        .filter(F.array_size("curves") >= min_days)
        .withColumn("digest", F.sha2(F.array_join("curves.name", " "), 256))
    )


def _find_connected_components(
    signatures: DataFrame, min_days: int, store: Store
) -> DataFrame:
    """(node, group) for every feed with a signature, in a table that outlives the ``store``."""
    twins = store(with_group_stats(signatures, ["digest"], "feed_id"))
    signatures = twins.filter("feed_id = least").select("feed_id", "curves")

    def merged(
        members: DataFrame, candidates: DataFrame, keep: Store = store
    ) -> DataFrame:
        return merge_connected_groups(
            members, _verified(candidates, signatures, min_days, store), keep
        )

    meetings = _build_curve_postings(signatures, min_days)
    with_least = _select_top_candidates(
        with_group_stats(meetings, ["curve"], "node").selectExpr(
            "node as a", "least as b"
        )
    )
    members, n_before = (
        merged(twins.selectExpr("feed_id as node", "least as group"), with_least),
        math.inf,
    )
    for attempt in count():
        meetings = store(
            _filter_multi_group_postings(
                meetings.drop("group").join(force_shuffle_join(members), "node")
            )
        )
        n_meetings, n_pairs = _count_postings_and_pairs(meetings)
        if n_pairs <= _SMALL_PAIR_COUNT * n_meetings or n_pairs > 0.9 * n_before:
            return merged(
                members, _find_cross_group_pairs(meetings, min_days), materialize
            )
        members, n_before = (
            merged(
                members,
                _select_top_candidates(_sample_representative_pairs(meetings, attempt)),
            ),
            n_pairs,
        )


def _build_curve_postings(signatures: DataFrame, min_days: int) -> DataFrame:
    """A row per feed (``node``) and ``curve`` that it is matched on, with the number of curves it is ``spared``."""
    n_crowded = F.array_size(F.filter("curves", lambda curve: curve["size"] > _CROWD))
    rarest = F.slice("curves", 1, F.array_size("curves") - F.col("spared"))
    sparing = signatures.withColumn("spared", F.least(n_crowded, F.lit(min_days - 1)))
    return sparing.select(
        F.col("feed_id").alias("node"),
        "spared",
        F.inline(rarest).alias("n_feeds", "curve"),
    )


def _join_on_curve(
    rows: DataFrame, others: DataFrame, feed: str, *keys: str
) -> DataFrame:
    """Join by curve and ``keys``. Only a crowded curve is spread over several tasks, which each get its ``others``."""
    lanes = F.least(F.ceil(F.col("n_feeds") / _CROWD), F.lit(SALT_BUCKETS))
    return salted_join(rows, others, ["curve", "n_feeds", *keys], feed, lanes=lanes)


def _filter_multi_group_postings(meetings: DataFrame) -> DataFrame:
    """The meetings on curves that have feeds of several groups."""
    curves = meetings.groupBy("curve", "n_feeds").agg(
        (F.min("group") < F.max("group")).alias("contested")
    )
    return _join_on_curve(
        meetings, curves.filter("contested").drop("contested"), "node"
    )


def _count_postings_and_pairs(meetings: DataFrame) -> tuple[int, float]:
    """How many meetings there are, and how many pairs ``_still_apart`` would make of them."""
    size = F.col("count").cast("double")
    curves = meetings.groupBy("curve", "group").count().groupBy("curve")
    pairs = curves.agg(
        F.sum("count").alias("feeds"),
        ((F.sum(size) ** 2 - F.sum(size**2)) / 2).alias("pairs"),
    )
    return pairs.agg(F.zeroifnull(F.sum("feeds")), F.zeroifnull(F.sum("pairs"))).first()


def _sample_representative_pairs(meetings: DataFrame, attempt: int) -> DataFrame:
    """The feeds (a, b) that are drawn for each group on a curve, and for the whole curve."""
    lot = F.struct(F.xxhash64("curve", "node", F.lit(attempt)).alias("lot"), "node")
    envoys = meetings.groupBy("curve", "group").agg(F.min(lot).alias("envoy"))
    return with_group_stats(envoys, ["curve"], "envoy").selectExpr(
        "envoy.node as a", "least.node as b"
    )


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """For each a, the few b that it faces most often. Any link among the others is found by ``_still_apart``."""
    counted = candidates.filter("a != b").groupBy("a", "b").count()
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("count"), "b"))
    return counted.withColumn("place", place).filter(F.col("place") <= _FEW_PARTNERS)


def _find_cross_group_pairs(meetings: DataFrame, min_days: int) -> DataFrame:
    """The feeds (a, b) of different groups that meet often enough to be linked.

    A curve that two feeds share without meeting on it is crowded, and there are fewer than ``min_days`` of those. So
    there are no more of them than either feed is spared.
    """
    others = meetings.selectExpr(
        "curve",
        "n_feeds",
        "group as other_group",
        "node as b",
        "spared as other_spared",
    )
    groups = others.select("curve", "n_feeds", "other_group").distinct()
    facing = _join_on_curve(
        meetings.withColumnRenamed("node", "a"), groups, "a"
    ).filter("other_group < group")
    pairs = _join_on_curve(facing, others, "a", "other_group")
    met = pairs.groupBy(
        "a", "b", F.least("spared", "other_spared").alias("unseen")
    ).count()
    return met.filter(F.col("count") + F.col("unseen") >= min_days)


def _verified(
    candidates: DataFrame, signatures: DataFrame, min_days: int, store: Store
) -> DataFrame:
    """The candidate pairs (a, b) that really agree on enough days. A whole group may face the same b."""
    pairs = store(candidates.select("a", "b").filter("a != b").distinct())
    names = signatures.select("feed_id", "curves.name")
    facing = adaptive_salted_join(
        pairs, names.toDF("b", "of_b"), "b", store=store, bulky=True
    )
    compared = facing.join(force_shuffle_join(names.toDF("a", "of_a")), "a")
    return store(
        compared.filter(
            F.array_size(F.array_intersect("of_a", "of_b")) >= min_days
        ).select("a", "b")
    )
