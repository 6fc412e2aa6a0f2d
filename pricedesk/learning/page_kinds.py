"""Classify pages as daily, weekly, monthly, other or blocked using bag-of-words features."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.learning.fitting import fit, hash_tokens
from pricedesk.operators.pages import (
    REPORT,
    filter_by_role,
    select_per_capture,
    with_text,
)
from pricedesk.workspace import materialize

FALLBACK_KIND = "other"


def classify_report_pages(
    pages: DataFrame, labels: DataFrame, cutoff: date, model_path: str | None = None
) -> DataFrame:
    """Return the ``predicted`` kind of each report capture with content, and its manual ``label`` if unanimous."""
    consensus = labels.groupBy("capture_id").agg(
        F.when(F.min("kind") == F.max("kind"), F.min("kind")).alias("kind")
    )
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+|\$"), 0)
    )
    reports = with_text(filter_by_role(pages, REPORT).dropna(subset="html"))
    documents = select_per_capture(
        reports, (F.col("run_date") >= cutoff).alias("held_out"), tokens.alias("tokens")
    )
    dataset = materialize(
        hash_tokens(documents).drop("tokens").join(consensus, "capture_id", "left")
    )

    stages = [
        StringIndexer(
            inputCol="kind", outputCol="target", stringOrderType="alphabetAsc"
        ),
        LogisticRegression(
            labelCol="target",
            family="multinomial",
            regParam=3e-3,
            standardization=False,
            maxIter=20,
        ),
    ]
    model = fit(
        Pipeline(stages=stages),
        dataset.filter("not held_out and kind is not null"),
        model_path,
    )
    to_score = dataset.withColumnRenamed("kind", "label")
    if model is None:
        return to_score.select(
            "capture_id", "held_out", "label", F.lit(FALLBACK_KIND).alias("predicted")
        )
    indexer, classifier = model.stages
    predicted = F.lit(indexer.labels)[F.col("prediction").cast("int")]
    return classifier.transform(to_score).select(
        "capture_id", "held_out", "label", predicted.alias("predicted")
    )
