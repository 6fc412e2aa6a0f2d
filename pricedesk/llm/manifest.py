"""Merkle manifest of a dataset: a root hash that commits to every record, and a short inclusion proof for each.

Each source has a tree over its records in id order, and a top-level tree combines the sources' subroots. A record's
leaf position is its rank in its source's id bitmap (``bitmap_rank``), so the records are never sorted. Each level is
aggregated by writing every node to its slot in its parent's array. Proofs are built top-down from the root, so each
node is joined only with its own few children, even when the dataset is heavily skewed towards one source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricedesk.functions.columns import is_true
from pricedesk.llm.bitmap_rank import (
    build_bitmaps,
    get_ranked_keys,
    collect_by_slot,
    with_prefix_sum,
    with_rank,
)
from pricedesk.operators.skew import with_range_segments
from pricedesk.workspace import Store, materialize, scratch_tables

_TABLES = ("contested", "bitmaps", "branches", "sources", "crown")


@dataclass(frozen=True)
class MerkleConfig:
    """Tree layout: a leaf hashes a record's ``fields``, and a parent hashes up to ``fan_out`` consecutive children."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_out: int = 16

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, not {self.fan_out}")

    def leaf(self) -> Column:
        """Return the leaf hash, encoding each field as ``<byte length>:<text>``, or as ``-`` if null."""
        texts = (F.col(name).cast("string") for name in self.fields)
        return _hash(
            *(
                F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                for text in texts
            )
        )


@dataclass(frozen=True)
class Manifest:
    """Merkle trees of a dataset with an integer ``doc_id`` and a ``source``. All hashes are hex-encoded SHA-256.

    ``bitmaps`` gives the leaf positions. ``branches`` and ``crown`` hold the children of every internal node of the
    per-source trees and the top-level tree, respectively. ``sources`` holds each source's subroot and its position in
    the top-level tree, ordered by UTF-8 bytes with nulls first. The root of a single-leaf tree is that leaf.

    Records equal in all fields are deduplicated into one leaf. Records with a null id, and distinct records that
    share an id within a source (listed in ``contested``), come after that source's other records, ordered by hash.
    Nulls and texts of any length are hashed like any other value. Other columns are ignored, and an empty dataset has
    no root.
    """

    contested: DataFrame
    bitmaps: DataFrame
    branches: DataFrame
    sources: DataFrame
    crown: DataFrame
    root: str | None
    layout: MerkleConfig

    @classmethod
    def build(
        cls, records: DataFrame, layout: MerkleConfig = MerkleConfig()
    ) -> Manifest:
        """Build the trees from a single scan of the records and materialize them in the shared directory."""
        with scratch_tables(records.sparkSession) as store:
            leaves = store(_build_leaves(records, layout))
            conflicting_ids = materialize(
                leaves.groupBy("tree", "doc_id")
                .count()
                .filter("count > 1")
                .drop("count")
            )
            keyed = _with_bitmap_keys(leaves, conflicting_ids)
            bitmaps = _offset_hash_ranks(build_bitmaps(keyed, store))
            leaf_nodes = with_rank(keyed, bitmaps).selectExpr(
                "tree", "rank as place", "leaf as node"
            )
            branches, subroots = _build_merkle_trees(leaf_nodes, layout.fan_out, store)
            sources = materialize(_with_tree_positions(subroots, store))
            top_tree, roots = _build_merkle_trees(
                sources.select(F.lit(0).alias("tree"), "place", "node"),
                layout.fan_out,
                store,
            )
            bitmaps, branches, top_tree = map(
                materialize, (bitmaps, branches, top_tree)
            )
            return cls(
                conflicting_ids,
                bitmaps,
                branches,
                sources,
                top_tree,
                roots.agg(F.max("node")).first()[0],
                layout,
            )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a manifest saved by ``write``."""
        metadata = spark.read.parquet(f"{path}/root").first()
        tables = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
        return cls(
            *tables,
            metadata.root,
            MerkleConfig(tuple(metadata.fields), metadata.fan_out),
        )

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. The root is written last, so any readable manifest is complete."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        metadata = [(self.root, list(self.layout.fields), self.layout.fan_out)]
        schema = "root string, fields array<string>, fan_out int"
        self.sources.sparkSession.createDataFrame(metadata, schema).coalesce(
            1
        ).write.parquet(f"{path}/root")

    def entries(self) -> DataFrame:
        """Return each record's ``doc_id``, ``source`` and ``leaf``. Conflicting ids are not kept and appear as null."""
        children = self.branches.filter("level = 0").select(
            "tree", "parent", F.posexplode("children")
        )
        leaves = children.selectExpr(
            "tree", f"parent * {self.layout.fan_out} + pos as rank", "col as leaf"
        )
        ids = get_ranked_keys(self.bitmaps).selectExpr(
            "group.tree", "rank", "if(group.by_hash, null, key) as doc_id"
        )
        return ids.join(leaves, ["tree", "rank"]).select(
            "doc_id", "tree.source", "leaf"
        )

    def missing(self, received: DataFrame) -> DataFrame:
        """Return the ``entries`` that are missing or corrupted in ``received`` and must be fetched again."""
        return self.entries().join(
            received.select(self.layout.leaf().alias("leaf")).distinct(),
            "leaf",
            "left_anti",
        )

    def verify(self, received: DataFrame) -> DataFrame:
        """Verify records against the root hash.

        Returns one row per distinct record, with ``doc_id``, ``source`` and ``copies``. ``leaf``, ``subroot``, ``root``
        and ``proof`` are the manifest's values for the record's source and id; the proof lists the ``left`` and
        ``right`` siblings at each level up to the root. ``folded_root`` is recomputed from the received record, and
        ``verified`` is true if it equals the root. A record with no position in the manifest gets nulls there and
        fails verification. Empty input returns no rows.
        """
        fan_out = self.layout.fan_out
        empty_proof = F.array().cast("array<struct<left: string, right: string>>")
        root_proof = self.crown.filter("is_top").select(
            "tree", empty_proof.alias("proof")
        )
        sources = self.sources.selectExpr("0 as tree", "place", "tree as own_tree")
        subroot_proofs = _with_proof(
            sources, self.crown, root_proof, fan_out
        ).selectExpr("own_tree as tree", "node as subroot", "proof")
        ranked = with_rank(
            _with_bitmap_keys(_build_leaves(received, self.layout), self.contested),
            self.bitmaps,
        )
        # Spread unmatched records over negative positions, outside every tree, to avoid skew on a null join key.
        position = F.coalesce("rank", F.xxhash64("leaf").bitwiseOR(-(1 << 63)))
        leaves = ranked.select(
            "tree",
            position.alias("place"),
            "doc_id",
            "copies",
            F.col("leaf").alias("received"),
        )
        computed_root = F.aggregate(
            "proof",
            F.col("received"),
            lambda node, step: _hash(step.left, node, step.right),
        )
        with_proofs = _with_proof(
            leaves, self.branches, materialize(subroot_proofs), fan_out
        ).select(
            "doc_id",
            "tree.source",
            "copies",
            F.col("node").alias("leaf"),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            "proof",
            computed_root.alias("folded_root"),
        )
        return with_proofs.withColumn(
            "verified", is_true(F.col("folded_root") == F.col("root"))
        )


def _hash(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _build_leaves(records: DataFrame, layout: MerkleConfig) -> DataFrame:
    """Return (tree, doc_id, leaf, copies). ``tree`` wraps the source in a struct to make joins on it null-safe."""
    keys = (
        F.struct("source").alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        layout.leaf().alias("leaf"),
    )
    return (
        records.select(*keys)
        .groupBy("tree", "doc_id", "leaf")
        .agg(F.count("*").alias("copies"))
    )


def _with_bitmap_keys(leaves: DataFrame, conflicting_ids: DataFrame) -> DataFrame:
    """Add each leaf's bitmap ``group`` and ``key``: its id if unique and non-null, otherwise 64 bits of its hash."""
    flagged = leaves.join(
        conflicting_ids.withColumn("shares_id", F.lit(True)), ["tree", "doc_id"], "left"
    )
    by_hash = F.col("doc_id").isNull() | F.col("shares_id").isNotNull()
    hash_key = (
        F.conv(F.substring("leaf", 1, 16), 16, 10).cast("decimal(20)")
        + F.lit(-(1 << 63))
    ).cast("long")
    group = F.struct("tree", by_hash.alias("by_hash"))
    key = F.when(by_hash, hash_key).otherwise(F.col("doc_id"))
    return flagged.select(*leaves.columns, group.alias("group"), key.alias("key"))


def _offset_hash_ranks(bitmaps: DataFrame) -> DataFrame:
    """Offset the ranks in each source's hash bitmap so that they follow those in its id bitmap."""
    by_id = bitmaps.filter("not group.by_hash")
    by_hash = bitmaps.filter("group.by_hash")
    id_counts = by_id.groupBy("group.tree").agg(F.sum("count").alias("taken"))
    joined = by_hash.withColumn("tree", F.col("group.tree")).join(
        id_counts, "tree", "left"
    )
    rank_offset = F.col("before") + F.coalesce("taken", F.lit(0))
    return by_id.unionByName(
        joined.withColumn("before", rank_offset).drop("tree", "taken")
    )


def _build_merkle_trees(
    nodes: DataFrame, fan_out: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Build branches (tree, level, parent, children, is_top) and roots (tree, node) from (tree, place, node) leaves."""
    branches = None
    level = 0
    parent_hash = _hash(F.array_join("children", ""))
    while True:
        children = collect_by_slot(F.col("place"), F.col("node"), fan_out).alias(
            "children"
        )
        parents = store(
            nodes.groupBy("tree", _parent_index(fan_out)).agg(children)
        ).withColumn("level", F.lit(level))
        branches = parents if branches is None else branches.union(parents)
        # A tree's first two branches show whether it needs another level, so the rest are not shuffled to one task.
        unfinished = parents.filter("parent = 1").select("tree")
        if unfinished.isEmpty():
            break
        non_roots = parents.filter("parent > 0").unionByName(
            parents.filter("parent = 0").join(unfinished, "tree")
        )
        nodes = non_roots.select(
            "tree", F.col("parent").alias("place"), parent_hash.alias("node")
        )
        level += 1

    leftmost = branches.filter("parent = 0")
    leftmost = leftmost.withColumn(
        "is_top", F.col("level") == F.max("level").over(Window.partitionBy("tree"))
    )
    root = F.when(F.size("children") == 1, F.col("children")[0]).otherwise(parent_hash)
    other_branches = branches.filter("parent > 0").withColumn("is_top", F.lit(False))
    return leftmost.union(other_branches), leftmost.filter("is_top").select(
        "tree", root.alias("node")
    )


def _with_tree_positions(subroots: DataFrame, store: Store) -> DataFrame:
    """Add each tree's position (``place``) in source order. Ranks by segment, as sources may not fit in one task."""
    segments = store(
        with_range_segments(
            subroots.withColumn("source", F.col("tree.source")), [], ["source"]
        )
    )
    counts = segments.groupBy(
        F.lit(True).alias("group"), F.col("stretch").alias("place")
    ).count()
    offsets = with_prefix_sum(counts, (1 << 31) - 1).selectExpr(
        "place as stretch", "before"
    )
    position = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("stretch").orderBy("source"))
        - 1
    )
    return segments.join(offsets, "stretch").select(
        "tree", position.alias("place"), "node"
    )


def _with_proof(
    leaves: DataFrame, branches: DataFrame, root_proofs: DataFrame, fan_out: int
) -> DataFrame:
    """Add each (tree, place) leaf's ``node`` hash and its root's columns, extending ``proof`` down to the leaf."""
    nodes = None
    for level in range(branches.agg(F.max("level")).first()[0] or 0, -1, -1):
        level_branches = branches.filter(F.col("level") == level).drop("level")
        parents = level_branches.filter("is_top").join(root_proofs, "tree")
        if nodes is not None:
            parents = parents.unionByName(
                nodes.drop("node").withColumnsRenamed(
                    {"place": "parent", "own": "children"}
                )
            )
        child_branches = branches.filter(
            (F.col("level") == level - 1) & ~F.col("is_top")
        )
        children = (
            child_branches.selectExpr("tree", "parent as place", "children as own")
            if level
            else leaves
        )
        nodes = _descend_one_level(children, parents, fan_out).withColumn(
            "is_top", F.lit(False)
        )
    return nodes.drop("is_top")


def _descend_one_level(nodes: DataFrame, parents: DataFrame, fan_out: int) -> DataFrame:
    children = F.col("children")
    slot = F.pmod("place", F.lit(fan_out)).cast("int")
    siblings = {
        "left": F.slice(children, 1, slot),
        "right": F.slice(children, slot + 2, fan_out),
    }
    extended = F.array_prepend(
        "proof",
        F.struct(
            *(F.array_join(hashes, "").alias(side) for side, hashes in siblings.items())
        ),
    )
    proof = F.when(F.col("is_top") & (F.size(children) == 1), F.col("proof")).otherwise(
        extended
    )
    joined = nodes.select("*", _parent_index(fan_out)).join(
        parents, ["tree", "parent"], "left"
    )
    return joined.withColumns({"node": F.get(children, slot), "proof": proof}).drop(
        "parent", "children", "is_top"
    )


def _parent_index(fan_out: int) -> Column:
    return F.expr(f"place div {fan_out}").alias("parent")
