"""Infer the price column in sheets with renamed, moved or missing headers.

Sheets where the header rules find the column provide the training data. Each column has two feature sets
that are independent of header position: the words it contains, and how many of its values match the
prices in the feed's other sheets for the same weeks. The model also trains on each feature set
separately, so it can still predict when the other is missing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricedesk.functions.numbers import midpoint
from pricedesk.learning.fitting import (
    TOKEN_BUCKETS,
    fit,
    hash_tokens,
    with_probability,
    build_binary_classifier,
)
from pricedesk.operators.sheet_history import (
    detect_archived_layouts,
    extract_dated_ranges,
)
from pricedesk.operators.skew import prepare_for_skew_join
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.workspace import materialize

_COLUMN_KEYS = ["sheet_id", "col_idx"]
_AGREEMENT_LEVELS = 3


def infer_sheet_layouts(
    sheets: DataFrame,
    cells: DataFrame,
    cutoff: date,
    rules: Rules = DEFAULT_RULES,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return one row per archived sheet with its rule-based, predicted and resolved price columns.

    ``model_col`` is null if no column reaches ``min_confidence``. ``price_col`` is ``rule_col``, falling back to
    ``model_col``. ``price_date`` and ``value`` hold the last dated midpoint in ``price_col``.
    """
    layouts = materialize(
        detect_archived_layouts(sheets, cells, rules).select(
            "sheet_id",
            "feed_id",
            (F.col("run_date") >= cutoff).alias("held_out"),
            F.when(F.col("usable"), F.col("price_col")).alias("rule_col"),
        )
    )
    numeric_features = _build_numeric_features(
        materialize(extract_dated_ranges(cells).join(layouts, "sheet_id"))
    )
    features = numeric_features.join(
        _build_text_features(cells), _COLUMN_KEYS, "left"
    ).withColumn("words", F.coalesce("words", F.array()))
    dataset = materialize(features.withColumn("tokens", F.concat("words", "agreement")))

    examples = (
        dataset.filter("rule_col is not null and not held_out")
        .withColumn("label", (F.col("col_idx") == F.col("rule_col")).cast("double"))
        .withColumn(
            "tokens",
            F.explode(F.array_distinct(F.array("tokens", "words", "agreement"))),
        )
        .filter(F.array_size("tokens") > 0)
    )
    scored = with_probability(
        fit(build_binary_classifier(), hash_tokens(examples)),
        hash_tokens(dataset),
        "confidence",
    )

    candidate = F.struct(
        "confidence", (-F.col("col_idx")).alias("leftness"), "col_idx", "last"
    )
    best_candidates = scored.groupBy("sheet_id").agg(
        F.max("confidence").alias("confidence"),
        F.max(F.when(F.col("confidence") >= min_confidence, candidate)).alias(
            "by_model"
        ),
        F.max(F.when(F.col("col_idx") == F.col("rule_col"), F.col("last"))).alias(
            "by_rules"
        ),
    )
    last_price = F.when(F.col("rule_col").isNull(), F.col("by_model.last")).otherwise(
        F.col("by_rules")
    )
    return layouts.join(best_candidates, "sheet_id", "left").select(
        *layouts.columns,
        F.col("by_model.col_idx").alias("model_col"),
        "confidence",
        F.coalesce("rule_col", "by_model.col_idx").alias("price_col"),
        last_price.price_date.alias("price_date"),
        last_price.value.alias("value"),
    )


def _build_text_features(cells: DataFrame) -> DataFrame:
    """Collect the hashed words of each sheet column. Bucketing before aggregation bounds the array size."""
    words = F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}{2,}"), 0)).alias(
        "word"
    )
    bucket = F.pmod(F.xxhash64(F.lower("word")), F.lit(TOKEN_BUCKETS)).cast("string")
    column_words = cells.filter("col_idx > 0").select(*_COLUMN_KEYS, words)
    return column_words.groupBy(*_COLUMN_KEYS).agg(F.collect_set(bucket).alias("words"))


def _build_numeric_features(ranges: DataFrame) -> DataFrame:
    """Compute the ``last`` midpoint and a cross-sheet ``agreement`` token for each column of dated ranges."""
    join_keys = ["feed_id", "price_date", "low", "high"]
    grouped_prices = ranges.filter("col_idx = rule_col").groupBy(*join_keys)
    reference_prices = grouped_prices.agg(
        F.min("sheet_id").alias("one"), F.max("sheet_id").alias("another")
    )
    matches_other_sheet = (F.col("one") != F.col("sheet_id")) | (
        F.col("another") != F.col("sheet_id")
    )
    dated_price = F.struct(
        "price_date", midpoint(F.col("low"), F.col("high")).alias("value")
    )
    column_stats = (
        ranges.join(prepare_for_skew_join(reference_prices), join_keys, "left")
        .groupBy(*_COLUMN_KEYS, "held_out", "rule_col")
        .agg(
            F.count_if(matches_other_sheet).alias("n_agreeing"),
            F.max_by(dated_price, "row_idx").alias("last"),
        )
    )
    # If no column has a match, the feed's other sheets provide no signal, so no token is emitted.
    max_matches = F.max("n_agreeing").over(Window.partitionBy("sheet_id"))
    token = F.concat(
        F.lit("agreement:"),
        F.floor(F.try_divide(_AGREEMENT_LEVELS * F.col("n_agreeing"), max_matches)),
    )
    return column_stats.withColumn("grade", token).withColumn(
        "agreement", F.array_compact(F.array("grade"))
    )
