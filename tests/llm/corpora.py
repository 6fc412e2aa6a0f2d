"""Synthetic documents and helpers for the corpus operator tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pyarrow.parquet as pq

SYLLABLES = ("ba", "do", "ké", "lu", "mi", "na", "or", "pe", "ri", "sü", "ta", "ve")
# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    *(
        "document",
        "original",
        "row",
        "rank",
        "count",
        "digest",
        "token",
        "tokens",
        "size",
        "start",
        "label",
        "words",
    ),
    *(
        "score",
        "terms",
        "judged",
        "removed",
        "kept",
        "changed",
        "host",
        "path",
        "rule",
        "verdict",
        "target",
        "a.b",
    ),
    *(
        "token_ids",
        "decoded",
        "payload",
        "node",
        "tree",
        "norm",
        "cell",
        "shingle",
        "text_hash",
        "bucket",
    ),
)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random synthetic words. Different seeds produce no shared passages."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    return " ".join(generate_words(seed, count))


def make_documents(spark, rows):
    """Create a DataFrame of (doc_id, text) rows spread over several partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(f"'mine' as `{name}`" for name in CLASHING_COLUMNS if name not in df.columns),
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()
