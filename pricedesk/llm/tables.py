"""Readers for the input tables and tokenizer files used by the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read one column of the labels table as (doc_id, label)."""
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary."""
    return Vocabulary.from_file(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
