"""Select conversations from reply trees using pointer jumping (iterative self-joins).

Iteration k holds each message's ancestor 2^k levels up and the score totals along the way, so a tree of depth d
takes log2(d) iterations. This gives the length and score of every root-to-leaf path. Only the selected paths are
then expanded, by reusing the ancestor tables, so the cost depends on the message count even for a tree with many
long branches. Message text is attached only at the end, and no tree has to fit in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.operators.latest import get_latest_records
from pricedesk.operators.skew import with_previous_row
from pricedesk.workspace import (
    Store,
    materialize,
    release_shuffle_files,
    scratch_tables,
)

_BRANCH_COLUMNS = ("branch", "branch_score", "turn")


def select_top_branches(messages: DataFrame, n_branches: int | None = 1) -> DataFrame:
    """Return the turns of the top ``n_branches`` root-to-leaf paths of each tree, or of all paths if None.

    Takes (conv_id, message_id, parent_id, role, text, score) and ignores other columns. Returns conv_id, branch
    (1-based rank), branch_score, turn (0-based), role and text. A branch's score is the mean of its message scores,
    excluding null and NaN. Unscored branches rank last; ties are broken by longest path, then by smallest leaf id.

    A message whose parent is null or missing from its tree is a root. Messages with a null id or a cycle in their
    ancestry are dropped. Duplicate ids are resolved by keeping the greatest row by score, parent, role and text.
    Rows with a null conv_id form one tree.
    """
    score = F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")
    keyed = messages.filter("message_id is not null").select(
        _null_safe_key("conv_id", "tree"),
        F.col("message_id").alias("node"),
        "parent_id",
        score,
        "role",
        "text",
    )
    keys = ["tree", "node"]
    paths = _select_top_paths(
        get_latest_records(keyed.drop("role", "text"), keys, ["score", "parent_id"]),
        n_branches,
    )
    texts = get_latest_records(keyed, keys, ["score", "parent_id", "role", "text"])
    return paths.join(texts, keys).select(
        "tree.conv_id", *_BRANCH_COLUMNS, "role", "text"
    )


def build_linear_branches(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (conv_id, turn, role, text) to the output format of ``select_top_branches``.

    Each turn is treated as a reply to the previous one. All rows are kept, including duplicates, and rows with the
    same turn stay in one turn. A null turn sorts last. Rows with a null conv_id form one conversation. Other columns
    are ignored. The result is partitioned by conv_id.
    """
    turn_key = F.struct(F.col("turn").isNull().alias("unknown"), "turn")
    keyed = turns.select(
        _null_safe_key("conv_id", "tree"), turn_key.alias("node"), "role", "text"
    )
    lagged = with_previous_row(
        keyed.select("tree", "node").distinct(), ["tree"], ["node"], ["node"]
    )
    nodes = lagged.selectExpr(
        "tree", "node", "previous.node as parent_id", "double(null) as score"
    )
    return _attach_texts_by_conversation(_select_top_paths(nodes, 1), keyed)


def _null_safe_key(column: str, alias: str) -> Column:
    """Wrap a column in a struct so that null join keys match each other."""
    return F.struct(column).alias(alias)


def _attach_texts_by_conversation(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach texts to each tree's single path, partitioned by conv_id for downstream formatting.

    Uses a union and a window because a join would shuffle the texts an extra time.
    """
    positions = paths.select("tree", "node", F.struct(*_BRANCH_COLUMNS).alias("place"))
    combined = positions.unionByName(texts, allowMissingColumns=True).select(
        "tree.conv_id", "node", "place", "role", "text"
    )
    return (
        combined.repartition("conv_id")
        .withColumn(
            "found",
            F.first("place", ignorenulls=True).over(
                Window.partitionBy("conv_id", "node")
            ),
        )
        .filter("place is null and found is not null")
        .select("conv_id", "found.*", "role", "text")
    )


def _select_top_paths(nodes: DataFrame, n_branches: int | None) -> DataFrame:
    """Return the ``branch`` and ``turn`` of each node on the top paths, given distinct (tree, node, parent_id, score)."""
    spark = nodes.sparkSession
    with scratch_tables(spark) as store:
        nodes = store(nodes)
        ancestor_tables = _build_ancestor_tables(nodes, store)
        paths = materialize(
            _expand_paths(
                _select_top_leaves(nodes, ancestor_tables, n_branches), ancestor_tables
            )
        )
    release_shuffle_files(spark)
    return paths


def _build_ancestor_tables(nodes: DataFrame, store: Store) -> list[DataFrame]:
    """Build one table per iteration with each pending node's ``ancestor`` and the path totals up to, but excluding, it.

    A node is pending until it reaches its root. Every iteration resolves at least one node while any can still be
    resolved, so an iteration without progress means that only nodes with cyclic ancestry remain.
    """
    parents = nodes.select(
        "tree", F.col("node").alias("parent_id"), F.col("node").alias("ancestor")
    )
    initial = nodes.join(parents, ["tree", "parent_id"], "left").selectExpr(
        "tree",
        "node",
        "ancestor",
        "1L as length",
        "coalesce(score, 0) as total",
        "bigint(score is not null) as rated",
    )
    tables, prev_n_pending = [store(initial)], None
    while (n_pending := tables[-1].filter("ancestor is not null").count()) not in (
        0,
        prev_n_pending,
    ):
        # A node's ancestor may have been resolved in any earlier iteration.
        ancestors = reduce(
            DataFrame.union,
            (table.filter("ancestor is null") for table in tables[:-1]),
            tables[-1],
        )
        ancestors = ancestors.select(
            "tree", F.col("node").alias("ancestor"), F.struct("*").alias("above")
        )
        sum_exprs = (
            f"{name} + above.{name} as {name}" for name in ("length", "total", "rated")
        )
        next_table = (
            tables[-1]
            .join(ancestors, ["tree", "ancestor"])
            .selectExpr("tree", "node", "above.ancestor", *sum_exprs)
        )
        tables.append(store(next_table))
        prev_n_pending = n_pending
    return tables


def _select_top_leaves(
    nodes: DataFrame, ancestor_tables: list[DataFrame], n_branches: int | None
) -> DataFrame:
    """Rank the branches of each tree and return the leaf (last turn) of each selected one."""
    rooted = reduce(DataFrame.union, ancestor_tables).filter("ancestor is null")
    # Avoid an anti-join, which Spark would repeat for every table in the union.
    reply_counts = nodes.groupBy("tree", F.col("parent_id").alias("node")).agg(
        F.count("*").alias("n_replies")
    )
    leaves = rooted.join(reply_counts, ["tree", "node"], "left").filter(
        "n_replies is null"
    )
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc("branch_score"), F.desc("length"), "node"
    )
    ranked = leaves.withColumn(
        "branch_score", F.try_divide("total", "rated")
    ).withColumn("branch", F.row_number().over(rank_window))
    selected = (
        ranked if n_branches is None else ranked.filter(F.col("branch") <= n_branches)
    )
    return selected.select(
        "tree", "node", "branch", "branch_score", (F.col("length") - 1).alias("turn")
    )


def _expand_paths(turns: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand leaves into full paths by adding ancestors 2^k levels up. Descending k yields each turn exactly once."""
    for level, ancestors in reversed(list(enumerate(ancestor_tables[:-1]))):
        current_turn = F.struct("node", "turn")
        ancestor_turn = F.struct(
            F.col("ancestor").alias("node"), (F.col("turn") - 2**level).alias("turn")
        )
        turns = (
            turns.join(
                ancestors.filter("ancestor is not null"), ["tree", "node"], "left"
            )
            .select(
                "tree",
                "branch",
                "branch_score",
                F.inline(F.array(current_turn, ancestor_turn)),
            )
            .filter("node is not null")
        )
    return turns
