"""Chain traversal and connected components over edge tables, using a logarithmic number of joins.

Each iteration is checkpointed to shared storage, which truncates the query plan and allows recovery from the last
iteration after an executor is lost. Rows pointing to the same node or group are spread across all tasks to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.operators.skew import look_up
from pricedesk.workspace import Store, materialize, scratch_tables


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Given (node, next) edges with unique nodes, return each node's terminal node (``end``) and distance (``hops``).

    A chain terminates at a node that has a null ``next`` or no row. Both outputs are null if the chain enters a
    cycle. Pointer jumping doubles the distance covered in each iteration. While an acyclic path is unresolved,
    each iteration resolves a shorter path along it, so an iteration that resolves none leaves only cycles.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        return materialize(_traverse_chains(edges, checkpoint))


def merge_connected_groups(
    members: DataFrame, edges: DataFrame, keep: Store = materialize
) -> DataFrame:
    """Merge the groups in (node, group) that are connected by (a, b) edges between nodes, keeping the lowest group id.

    Each iteration merges every group into its lowest-id neighbour, which at least halves the number of connected
    groups every two iterations, regardless of chain length. Any number of edges may share the same ``b``.
    """
    with scratch_tables(members.sparkSession) as checkpoint:
        while True:
            a_groups, b_groups = (
                members.select(
                    F.col("node").alias(side), F.col("group").alias(f"of_{side}")
                )
                for side in "ab"
            )
            edges = checkpoint(
                look_up(edges.select("a", "b"), b_groups, "b", "a")
                .join(a_groups, "a")
                .filter("of_a != of_b")
            )
            if edges.isEmpty():
                return keep(members)
            parents = edges.groupBy(F.greatest("of_a", "of_b").alias("node")).agg(
                F.min(F.least("of_a", "of_b")).alias("next")
            )
            roots = _traverse_chains(parents, checkpoint).select(
                F.col("node").alias("group"), "end"
            )
            with_roots = look_up(members, roots, "group", "node")
            members = checkpoint(
                with_roots.select("node", F.coalesce("end", "group").alias("group"))
            )


def _traverse_chains(edges: DataFrame, checkpoint: Store) -> DataFrame:
    paths = checkpoint(
        edges.select(
            "node",
            F.coalesce("next", "node").alias("end"),
            F.col("next").isNotNull().cast("bigint").alias("hops"),
            F.col("next").isNull().alias("done"),
        )
    )
    resolved = paths.filter("done")
    pending = paths.filter("not done")
    prev_n_pending, n_pending = None, pending.count()
    while n_pending not in (0, prev_n_pending):
        successors = resolved.unionByName(pending).toDF(
            "end", "further", "more_hops", "arrives"
        )
        paths = checkpoint(
            look_up(pending, successors, "end", "node").select(
                "node",
                F.coalesce("further", "end").alias("end"),
                (F.col("hops") + F.coalesce("more_hops", F.lit(0))).alias("hops"),
                F.coalesce("arrives", F.lit(True)).alias("done"),
            )
        )
        resolved = resolved.unionByName(paths.filter("done"))
        pending = paths.filter("not done")
        prev_n_pending = n_pending
        n_pending = pending.count()
    return resolved.drop("done").unionByName(
        pending.select("node"), allowMissingColumns=True
    )
