r"""Format conversations as training text with a loss mask, and parse them back into turns.

Each turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>`` plus a newline. In roles and texts, a ``<``
followed by zero or more backslashes and a ``|`` is escaped with one more backslash, so ``<|`` becomes ``<\|``.
This prevents control token injection, is reversible, and leaves all other text unchanged.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.llm.reply_trees import select_top_branches

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"


def format_reply_trees(
    messages: DataFrame, n_branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Select each reply tree's branches with ``select_top_branches`` and format them with ``format_branches``."""
    return format_branches(select_top_branches(messages, n_branches), trained_role)


def format_branches(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Return one conversation per branch selected by ``reply_trees``: conv_id, branch, branch_score, text, loss_mask.

    The loss mask lists the zero-based, end-exclusive (start, end) code point spans of the ``trained_role`` texts.
    Null roles and texts are treated as empty, and an empty text of that role gets an empty span. Rows with the same
    turn number are rendered separately, ordered by role and then text, nulls last. Texts are never truncated; each
    conversation is a single value, so it must fit in one task's memory. Empty input returns no rows.
    """
    header = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    body = F.col("body")
    turn_window = Window.partitionBy("conv_id", "branch").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    cumulative_window = Window.partitionBy("conv_id", "branch").orderBy("place")
    span = F.struct("start", "end")
    return (
        turns.withColumn("place", F.row_number().over(turn_window))
        .withColumn("body", escape(F.col("text")))
        .withColumn("written", F.concat(header, body, F.lit(END)))
        .select(
            "conv_id",
            "branch",
            "branch_score",
            "place",
            "role",
            "written",
            F.length(body).alias("n_chars"),
        )
        .withColumn(
            "end", F.sum(F.length("written")).over(cumulative_window) - len(END)
        )
        .withColumn("start", F.col("end") - F.col("n_chars"))
        .groupBy("conv_id", "branch", "branch_score")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "written")))["written"],
                "",
            ).alias("text"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == trained_role, span))
            ).alias("loss_mask"),
        )
    )


def escape(text: Column) -> Column:
    """Escape control tokens in ``text``. Null becomes an empty string."""
    return _replace_if_contains_pipe(
        F.coalesce(text, F.lit("")), r"<(\\*+\|)", r"<\\$1"
    )


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return _replace_if_contains_pipe(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of unescaped (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, SEPARATOR, 1), START, -1)
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, SEPARATOR, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, rf"\Q{END}\E"), ""), parse_turn)


def extract_masked_texts(text: Column, mask: Column) -> Column:
    """Return the unescaped substring for each span of a loss mask."""

    # Spark's substring counts characters from the start for every span, which is quadratic in a long conversation.
    @F.arrow_udf("array<string>")
    def slice_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), masks.to_pylist())
        substrings = [
            [conversation[span["start"] : span["end"]] for span in spans]
            for conversation, spans in rows
        ]
        return pa.array(substrings, pa.list_(pa.string()))

    return F.transform(slice_spans(text, mask), unescape)


def _replace_if_contains_pipe(text: Column, pattern: str, replacement: str) -> Column:
    """Apply ``regexp_replace`` only to texts containing ``|``. Few do, so most rows skip the regex."""
    return F.when(
        text.contains("|"), F.regexp_replace(text, pattern, replacement)
    ).otherwise(text)
