"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar sets are packed into groups of bounded size, and each group is stored with the union of its tokens. A group's
rare tokens are used to look up candidate groups. A set's overlap with a candidate group's union is an upper bound on
its overlap with any member, so only sets that pass this bound are compared with the members (see ``token_groups``).

Exact duplicates are compared once. Near duplicates that span many groups form a *cluster*. Those within half the
maximum distance of the cluster's pivot form its *core*: by the triangle inequality they are all linked, so groups
in the same core are never compared with each other, however many there are.

When link counts are not needed, any sets known to be connected can serve as a core. Two large clusters therefore start
by comparing only a few pairs per group. The resulting connected components become the cores of the next pass, which
compares more pairs for the remaining sets, until every pair that could merge two components has been compared.

Tokens are 64-bit hashes of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.llm.arrays import slice_batches, list_array, parent_indices, run_offsets
from pricedesk.llm.documents import document_key
from pricedesk.llm.shingles import hash_shingles, hash_words, split_words
from pricedesk.llm.token_groups import (
    GROUP_SCHEMA,
    LINK_SCHEMA,
    link_groups,
    pack_groups,
)
from pricedesk.operators.graphs import merge_connected_groups
from pricedesk.operators.skew import look_up, adaptive_salted_join
from pricedesk.workspace import (
    Store,
    materialize,
    release_shuffle_files,
    scratch_tables,
)

# Sentinel core id for sets outside any core. A real core id is the node id of a member.
_NO_CORE = -1
# Number of pairs per group that two clusters may compare in the first pass, and its growth factor per pass.
_FIRST_BREADTH, _BREADTH_GROWTH = 2, 4
_UNLIMITED_BREADTH = 1 << 31


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    Each group holds about ``group_sets`` sets or ``group_tokens`` tokens. This bounds memory without affecting results.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    group_sets: int = 512
    group_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.group_sets, self.group_tokens) < 1
        ):
            raise ValueError("need 0 < threshold <= 1, and positive sizes")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of tokens that a set of this size must share with any match."""
        return F.ceil(size * self.ratio.numerator / self.ratio.denominator)

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given sizes and overlap meet the similarity threshold."""
        overlap = overlap.cast("long")
        return (
            overlap * self.ratio.denominator
            >= (size + other_size - overlap) * self.ratio.numerator
        )


def find_jaccard_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Assign each (doc_id, text) row to its connected component of near duplicates.

    Returns document, doc_id, n_shingles, n_links (the number of other rows it links to, including exact duplicates),
    component_id (the minimum id in the component, including its own) and is_first (true for one document per
    component: the first by ``document_key``). component_id is null only if all ids in the component are null.

    If ``count_links`` is false, n_links is omitted. The components are the same, but the cost for a large family of
    loosely similar documents scales with its size rather than its number of links. Only texts that nearly match such
    a family without linking to it must still be compared with all of its groups.

    Words are split on ASCII whitespace, with A-Z lowercased. Texts are never truncated. A text with too few words is
    a single shingle; null, empty and blank texts have no shingles and no links. Repeated rows count as exact
    duplicates and each get an output row. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(
        document_key(),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        "text",
    )
    with scratch_tables(spark) as store:
        sketches = store(_build_sketches(texts, config))
        candidates = store(_find_candidate_texts(sketches, config))
        release_shuffle_files(spark)
        unique_texts = (
            texts.select("digest", "text")
            .dropDuplicates(["digest"])
            .join(candidates, "digest")
        )
        sets = store(
            unique_texts.select(
                "node",
                "size",
                "copies",
                shingle_set(config.shingle_words).alias("tokens"),
            )
        )
        release_shuffle_files(spark)
        ranked = store(_rank_tokens(sets, config, store))
        release_shuffle_files(spark)
        clustered = store(_assign_clusters(ranked, config, store))
        components = _find_linked_components(
            clustered,
            config,
            _UNLIMITED_BREADTH if count_links else _FIRST_BREADTH,
            store,
        )
        result = materialize(
            _join_components_to_rows(sketches, candidates, components, store)
        )
    release_shuffle_files(spark)
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_jaccard_components`` component, preserving all columns.

    Ties between rows with the same id and text go to the row whose other columns sort first as JSON.
    """
    canonical_keys = (
        find_jaccard_components(docs, config, count_links=False)
        .filter("is_first")
        .select("document")
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("document").orderBy(
            F.to_json(F.col("original").dropFields("text"))
        )
    )
    deduped = (
        docs.select(F.struct("*").alias("original"), document_key())
        .withColumn("rank", rank)
        .filter("rank = 1")
    )
    return deduped.join(canonical_keys, "document", "left_semi").select("original.*")


def shingle_set(width: int) -> Column:
    """Return the distinct shingle hashes of the ``text`` column, in ascending order."""

    @F.arrow_udf("array<long>")
    def distinct_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, 1 << 20):
            words = split_words(texts, b"")
            tokens, offsets = hash_shingles(
                hash_words(words.values), words.offsets.to_numpy(), width
            )
            for start, end in zip(offsets, offsets[1:]):
                tokens[start:end].sort()
            run_starts = run_offsets(parent_indices(offsets), tokens)[:-1]
            yield list_array(tokens[run_starts], np.searchsorted(run_starts, offsets))

    return distinct_shingles("text")


def _build_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign row ids and compute each set's ``size`` and ``witnesses``, its tokens within a fixed hash range.

    The sampling rate is 4/3 of the maximum fraction of a set's tokens that can be missing from a match.
    """
    sample_rate = min(1, (1 - config.ratio) * Fraction(4, 3))
    max_hash = -(1 << 63) + int(sample_rate * ((1 << 64) - 1))
    return texts.withColumn("tokens", shingle_set(config.shingle_words)).select(
        F.monotonically_increasing_id().alias("row"),
        "document",
        "digest",
        F.size("tokens").cast("long").alias("size"),
        F.filter("tokens", lambda token: token <= max_hash).alias("witnesses"),
    )


def _find_candidate_texts(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (digest, size, node, copies) for the texts that may have a match.

    Most are pruned because too many of their sampled tokens appear in no other row. Only sampled tokens are shuffled.
    """
    singleton_counts = (
        sketches.select("row", F.explode("witnesses").alias("token"))
        .groupBy("token")
        .agg(F.min("row").alias("row"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("n_private"))
    )
    size = F.col("size")
    return (
        sketches.join(singleton_counts, "row", "left")
        .filter(
            (size > 0)
            & (size - F.coalesce("n_private", F.lit(0)) >= config.least_overlap(size))
        )
        .groupBy("digest", "size")
        .agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    )


def _rank_tokens(sets: DataFrame, config: SimilarityConfig, store: Store) -> DataFrame:
    """Keep each set's shared tokens, sorted by ascending frequency, and drop sets with too few to match.

    The ``n_probes``-token prefixes of two linked sets always intersect. A set's ``family`` is its rarest token that is
    about as frequent as its last probe token; near duplicates share this key regardless of edits and boilerplate.
    """
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    counts = store(tokens.groupBy("token").count().filter("count > 1"))
    shared = F.col("shared")
    n_probes = F.col("n_probes")
    size = F.col("size")
    return (
        adaptive_salted_join(tokens, counts, "token", store=store, counts=counts)
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared"))
        .join(sets.drop("tokens"), "node")
        .withColumn(
            "n_probes", (F.size(shared) - config.least_overlap(size) + 1).cast("int")
        )
        .filter(n_probes > 0)
        .withColumn(
            "common",
            F.filter(
                shared, lambda x: x["count"] * 2 > F.get(shared, n_probes - 1)["count"]
            ),
        )
        .select(
            "node",
            "size",
            "copies",
            "n_probes",
            shared["token"].alias("tokens"),
            F.col("common")[0]["token"].alias("family"),
            (2 * F.size("common") - size).alias("typicality"),
        )
    )


def _assign_clusters(
    ranked: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Split each family into two clusters: the core around its pivot (the most typical member), and the rest."""
    pivot = F.max_by(F.struct("node", "tokens"), F.struct("typicality", "node")).alias(
        "pivot"
    )
    cutoff = (1 + config.ratio) / 2
    overlap = F.size(F.array_intersect("tokens", "pivot.tokens")).cast("long")
    is_core = (
        overlap * (cutoff.numerator + cutoff.denominator)
        >= (F.col("size") + F.size("pivot.tokens")) * cutoff.numerator
    )
    cluster = F.struct(
        "family", F.when(is_core, F.col("pivot.node")).otherwise(_NO_CORE).alias("core")
    ).alias("cluster")
    with_pivot = adaptive_salted_join(
        ranked, ranked.groupBy("family").agg(pivot), "family", store=store
    )
    return with_pivot.select(cluster, "node", "size", "copies", "n_probes", "tokens")


def _find_linked_components(
    clustered: DataFrame, config: SimilarityConfig, breadth: int, store: Store
) -> DataFrame:
    """Return each linked set's component as (node, group, n_links). n_links is complete only if one pass suffices."""
    previous_edges = []
    while True:
        groups = store(_build_groups(clustered, config, store))
        candidate_pairs = store(_find_candidate_pairs(groups, config, breadth))
        all_edges = reduce(
            DataFrame.unionByName,
            [
                _compute_verified_edges(groups, candidate_pairs, config),
                _build_core_edges(groups),
                *previous_edges,
            ],
        )
        edges = store(
            all_edges.groupBy("node", "leader").agg(F.sum("n_links").alias("n_links"))
        )
        nodes = store(
            edges.groupBy("node").agg(
                F.min("leader").alias("group"), F.sum("n_links").alias("n_links")
            )
        )
        merged = merge_connected_groups(
            nodes.drop("n_links"), edges.selectExpr("node as a", "leader as b"), store
        )
        components = merged.join(nodes.drop("group"), "node")
        pending_pairs = candidate_pairs.filter("opened < lanes")
        if pending_pairs.isEmpty():
            return components
        clustered = store(
            _recluster_unresolved(clustered, pending_pairs, merged, config, store)
        )
        previous_edges = [components.withColumnRenamed("group", "leader")]
        breadth = breadth * _BREADTH_GROWTH


def _load(config: SimilarityConfig) -> Column:
    """Return an aggregate expression for the fractional number of groups needed to hold the sets."""
    return F.greatest(
        F.count("*") / config.group_sets, F.sum("size") / config.group_tokens
    )


def _build_groups(
    clustered: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Hash-partition each cluster into ``lanes`` buckets and pack each into a group keyed by its minimum node id."""
    large_clusters = store(
        clustered.groupBy("cluster")
        .agg(F.ceil(_load(config)).alias("lanes"))
        .filter("lanes > 1")
    )
    return (
        look_up(clustered, large_clusters, "cluster", "node")
        .fillna({"lanes": 1})
        .withColumn("lane", F.pmod(F.xxhash64("node"), "lanes"))
        .withColumn("group", F.min("node").over(Window.partitionBy("cluster", "lane")))
        .sortWithinPartitions("group")
        .mapInArrow(pack_groups, GROUP_SCHEMA)
    )


def _find_candidate_pairs(
    groups: DataFrame, config: SimilarityConfig, breadth: int
) -> DataFrame:
    """Pair each ``query`` group with each candidate ``cluster`` outside its core.

    The lookup uses the probe token columns of the matrix, aggregated to one row per cluster. The overlap of two sets
    is at most their shared probe tokens plus the larger set's tokens after its probes. ``opened`` is the number of
    buckets to compare: two clusters compare ``breadth`` pairs per group, which covers all pairs if either is small.
    """
    min_size = F.array_min("sets.sizes").alias("smallest")
    max_size = F.array_max("sets.sizes").alias("largest")
    postings = groups.select(
        "group", "cluster", "lane", "lanes", min_size, max_size, "probes"
    )
    postings = postings.withColumn("probes", F.explode("probes"))
    size_bounds = F.min("smallest").alias("least"), F.max("largest").alias("most")
    matrix = postings.groupBy("probes", "cluster", "lanes").agg(*size_bounds)
    queries = postings.withColumnsRenamed(
        {"group": "query", "cluster": "home", "lane": "own_lane", "lanes": "own_lanes"}
    )
    query_cluster, cluster, n_buckets, n_query_buckets = map(
        F.col, ("home", "cluster", "lanes", "own_lanes")
    )
    max_overlap = (
        F.col("hits") + config.least_overlap(F.greatest("largest", "most")) - 1
    )
    return (
        queries.join(matrix, "probes")
        .filter(
            (query_cluster <= cluster)
            & (
                (query_cluster["core"] != cluster["core"])
                | (query_cluster["core"] == _NO_CORE)
            )
        )
        .groupBy(
            "query",
            "home",
            "own_lane",
            "own_lanes",
            "smallest",
            "largest",
            "cluster",
            "lanes",
        )
        .agg(
            F.count("*").alias("hits"),
            F.min("least").alias("least"),
            F.max("most").alias("most"),
        )
        .filter(config.suffices(max_overlap, F.col("smallest"), F.col("least")))
        .withColumn(
            "opened",
            F.least(
                n_buckets,
                F.ceil((n_query_buckets + n_buckets) / n_query_buckets * breadth),
            ),
        )
    )


def _opened_pairs(meetings: DataFrame) -> DataFrame:
    """Return the (query, place) group pairs to compare, assigning candidate buckets to query groups round-robin."""
    return (
        meetings.withColumn(
            "step", F.explode(F.sequence(F.lit(1).cast("long"), "opened"))
        )
        .withColumn("lane", F.expr("(own_lane * opened + step) % lanes"))
        .filter("home != cluster or own_lane < lane")
        .select("query", F.struct("cluster", "lane").alias("place"))
    )


def _compute_verified_edges(
    groups: DataFrame, meetings: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, leader, n_links) edges for matches across each selected pair and within each non-core group."""
    queries = groups.selectExpr("group as query", "sets as queries")
    targets = groups.select(F.struct("cluster", "lane").alias("place"), "sets")
    pairs = look_up(_opened_pairs(meetings), queries, "query", "place").join(
        targets, "place"
    )
    non_core_groups = groups.filter(
        (F.col("cluster.core") == _NO_CORE) & (F.size("sets.nodes") > 1)
    )
    all_pairs = pairs.select("queries", "sets").union(
        non_core_groups.select("sets", "sets")
    )
    return all_pairs.mapInArrow(
        partial(link_groups, threshold=config.ratio), LINK_SCHEMA
    )


def _build_core_edges(groups: DataFrame) -> DataFrame:
    """Return (node, leader, n_links) edges connecting the sets of each core, which need no pairwise comparison."""
    n_rows = F.aggregate(
        "copies", F.lit(0).cast("long"), lambda acc, copies: acc + copies
    )
    core_groups = groups.filter(F.col("cluster.core") != _NO_CORE).select(
        "cluster", "group", "sets.nodes", "sets.copies"
    )
    cores = core_groups.groupBy("cluster").agg(
        F.min("group").alias("leader"), F.sum(n_rows).alias("in_core")
    )
    members = look_up(core_groups, cores, "cluster", "group").select(
        "leader", "in_core", F.inline(F.arrays_zip("nodes", "copies"))
    )
    return members.filter("in_core > copies").selectExpr(
        "nodes as node", "leader", "in_core - copies as n_links"
    )


def _recluster_unresolved(
    clustered: DataFrame,
    pending_pairs: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Recluster the sets that may have a match in a pair not yet compared, using each large component as a core.

    A set is pruned if even all of its shared tokens would not meet the threshold against its smallest candidate.
    """
    both_sides = pending_pairs.select("home", "least").union(
        pending_pairs.select("cluster", "smallest")
    )
    min_candidate_sizes = store(
        both_sides.groupBy(F.col("home").alias("cluster")).agg(
            F.min("least").alias("least")
        )
    )
    can_match = config.suffices(F.size("tokens"), F.col("size"), F.col("least"))
    sets = look_up(clustered, min_candidate_sizes, "cluster", "node").filter(can_match)

    members = components.join(clustered.select("node", "size"), "node")
    large_components = (
        members.groupBy("group").agg(_load(config).alias("load")).filter("load >= 0.25")
    )
    core_nodes = (
        look_up(components, large_components, "group", "node")
        .dropna(subset="load")
        .select("node", "group")
    )
    cluster = F.col("cluster").withField("core", F.coalesce("group", F.lit(_NO_CORE)))
    return (
        sets.join(core_nodes, "node", "left")
        .withColumn("cluster", cluster)
        .select(*clustered.columns)
    )


def _join_components_to_rows(
    sketches: DataFrame, candidates: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Join the components of the distinct texts back to all input rows."""
    texts = candidates.join(components, "node", "left").selectExpr(
        "digest",
        "coalesce(group, node) as class",
        "coalesce(n_links, 0) + copies - 1 as n_links",
    )
    digest_counts = candidates.selectExpr("digest", "copies as count")
    labeled_rows = store(
        adaptive_salted_join(
            sketches, texts, "digest", "left", store=store, counts=digest_counts
        ).selectExpr(
            "document",
            "size",
            "coalesce(class, row) as class",
            "coalesce(n_links, 0) as n_links",
        )
    )
    canonical_keys = labeled_rows.groupBy("class").agg(F.min("document").alias("first"))
    return adaptive_salted_join(
        labeled_rows, canonical_keys, "class", store=store
    ).select(
        "document",
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "n_links",
        (F.col("document") == F.col("first")).alias("is_first"),
    )
