"""Build document keys and join per-document results back to the input rows.

Operators that compare documents take rows with ``doc_id`` and ``text``. Rows that match on both are the same document
and all get its result. Rows with different text are different documents, even if their ids are equal or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return the non-null ``document`` key, which sorts by id (nulls last) and then by text hash."""
    id_is_null = F.col("doc_id").isNull().alias("no_id")
    return F.struct(id_is_null, "doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "document"
    )


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``docs`` to ``results`` on the ``document`` key. Result columns replace input columns of the same name."""
    result_columns = [name for name in results.columns if name != "document"]
    keyed_docs = docs.drop(*result_columns).select(
        F.struct("*").alias("original"), document_key()
    )
    return keyed_docs.join(results, "document", how).select(
        "original.*", *result_columns
    )
