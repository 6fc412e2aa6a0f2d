"""Corpus pipeline: toxicity filtering, document and passage deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. ``sf_dir`` holds the
training and reference data: the labelled documents and the benchmark. Every stage except the last preserves its
input columns, whatever their names. Empty input produces empty output, and texts are never truncated on input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.llm import bpe
from pricedesk.llm.decontamination import drop_contaminated
from pricedesk.llm.jaccard import drop_near_duplicates
from pricedesk.llm.queries import SCORE_THRESHOLD, build_toxicity_lexicon
from pricedesk.llm.repeats import drop_repeated_spans
from pricedesk.llm.tables import read, read_vocabulary
from pricedesk.llm.toxicity import drop_toxic
from pricedesk.workspace import materialize, release_shuffle_files, scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the lexicon flags as toxic. Null and empty texts are kept; duplicate rows are treated the same."""
    return drop_toxic(docs, build_toxicity_lexicon(spark, sf_dir), SCORE_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of exact and near duplicates.

    Texts without words are not clustered and are kept, although identical rows are still deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 100 bytes or more that occur earlier in the corpus, and recompute ``n_chars`` if present.

    Every row is kept, even if its text becomes empty. Null texts stay null, and duplicate rows are treated the same.
    """
    deduped_df = drop_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and duplicate rows are treated the same.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``token_ids`` and ``n_tokens`` columns. Null text produces no tokens."""
    return bpe.encode(docs, read_vocabulary()).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table. Each stage's output is written to Parquet and read back by the next."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
            release_shuffle_files(spark)
        return materialize(final_stage(spark, docs, sf_dir))
