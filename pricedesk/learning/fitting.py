"""Helpers for fitting, saving and applying MLlib models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedesk.functions.numbers import is_valid_price

TOKEN_BUCKETS = 1 << 13


def feature_vector(features: Iterable[Column]) -> Column:
    """Assemble the ``features`` vector column, filling nulls with 0."""
    return array_to_vector(
        F.array(
            *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
        )
    ).alias("features")


def hash_tokens(df: DataFrame) -> DataFrame:
    """Hash ``tokens`` into a binary ``features`` vector. Hashing needs no vocabulary, so models stay small."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=TOKEN_BUCKETS, binary=True
    ).transform(df)


def clipped_log_ratio(value: Column, base: Column, limit: float) -> Column:
    """Return log(value / base), clipped to [-limit, limit] so that a data entry error cannot dominate a fit."""
    log_ratio = F.log(value) - F.log(base)
    return (
        F.when(log_ratio > limit, limit)
        .when(log_ratio < -limit, -limit)
        .otherwise(log_ratio)
    )


def fit(
    estimator: Estimator, train_df: DataFrame, path: str | None = None
) -> Model | None:
    """Fit a model, or return None for empty input. If ``path`` is given, save it there and return the reloaded copy."""
    if train_df.isEmpty():
        return None
    model = estimator.fit(train_df)
    if path is None:
        return model
    model.write().overwrite().save(path)
    return type(model).load(path)


def fit_huber_regression(
    train_df: DataFrame, path: str | None = None, delta: float = 0.01, n_iter: int = 3
) -> Model | None:
    """Fit a Huber regression on all rows using iteratively reweighted least squares with a small L2 penalty.

    Residuals beyond ``delta`` are penalized linearly rather than quadratically, so the model learns from large
    price moves while staying robust to data entry errors.
    """
    estimator = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight")
    weight = delta / F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(delta)
    )
    predictions_df = train_df.withColumn("prediction", F.lit(0.0))
    for _ in range(0 if train_df.isEmpty() else n_iter - 1):
        predictions_df = estimator.fit(
            predictions_df.select("features", "label", weight.alias("weight"))
        ).transform(train_df)
    return fit(
        estimator,
        predictions_df.select("features", "label", weight.alias("weight")),
        path,
    )


def with_scaled_prediction(
    model: Model | None, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the price ``anchor * exp(prediction)``, falling back to ``anchor`` if it is invalid or there is no model."""
    if model is None:
        return df.withColumn(output_col, F.col("anchor"))
    price = F.col("anchor") * F.exp("prediction")
    return model.transform(df).withColumn(
        output_col, F.when(is_valid_price(price), price).otherwise(F.col("anchor"))
    )


def build_binary_classifier() -> Estimator:
    """Build a logistic regression estimator for a ``label`` of 0 or 1."""
    return LogisticRegression(
        family="binomial", regParam=1e-3, standardization=False, maxIter=25, tol=1e-4
    )


def with_probability(model: Model | None, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of label 1, or 0 if there is no model."""
    if model is None:
        return df.withColumn(output_col, F.lit(0.0))
    return model.transform(df).withColumn(
        output_col, vector_to_array(F.col("probability"))[1]
    )
