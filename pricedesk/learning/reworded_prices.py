"""Extract contract prices from notices that do not match the configured price phrases.

Notices that do match provide labeled training data: the matched amount is a positive example, and other
amounts, such as fees or last month's price, are negatives. Words from the phrases are excluded from the
features, so the model must identify a price from the remaining context, as it would in a reworded notice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedesk.functions.columns import let
from pricedesk.functions.numbers import dollars_to_cents
from pricedesk.functions.quotes import first_price_match
from pricedesk.functions.text import SPACE
from pricedesk.learning.fitting import (
    fit,
    hash_tokens,
    with_probability,
    build_binary_classifier,
)
from pricedesk.operators.pages import (
    REPORT,
    filter_by_role,
    select_per_capture,
    with_text,
)
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.workspace import materialize

_NUMBER = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?+"
_CENTS = r"(?:¢|cents?\b|cpg\b)"
# An amount is any number with a currency prefix or suffix.
_AMOUNT = rf"(?:(?:us)?\$|usd){SPACE}*+{_NUMBER}|{_NUMBER}{SPACE}*+(?:us{SPACE}++)?(?:{_CENTS}|dollars?\b|usd\b)"
_WORD_OR_AMOUNT = rf"{_AMOUNT}|\p{{L}}+"
_PER_GALLON = r"\A(?:per |a )?(?:us )?gal(?:lons?)?\b"
_WORDS_BEFORE, _WORDS_AFTER = 8, 6


def recover_reworded_prices(
    pages: DataFrame,
    cutoff: date,
    rules: Rules = DEFAULT_RULES,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return one row per report capture that mentions a monetary amount, with the amount predicted to be its price.

    ``model_cents`` is null unless a per-gallon amount reaches ``min_confidence``. ``phrase_cents`` is the
    phrase-matched price. ``unusual`` flags outliers below half or above twice the median training price.
    ``cents`` is the phrase-matched price, falling back to the model's price unless that is an outlier. As in the
    report, a zero price is kept: zero is the same in every unit, so it cannot be a unit error.
    """
    mentions = materialize(_extract_amount_mentions(pages, cutoff, rules))
    train_mentions = mentions.filter("phrase_cents is not null and not held_out")
    examples = train_mentions.withColumn(
        "label", (F.col("amount_cents") == F.col("phrase_cents")).cast("double")
    )
    scored = with_probability(
        fit(build_binary_classifier(), hash_tokens(examples)),
        hash_tokens(mentions),
        "confidence",
    )

    tiebreaker = (-F.col("place")).alias("earliness")
    best_candidate = F.max(
        F.struct("per_gallon", "confidence", tiebreaker, "amount_cents", "wording")
    ).alias("best")
    notices = scored.groupBy("capture_id", "feed_id", "held_out", "phrase_cents").agg(
        best_candidate
    )
    is_accepted = F.col("best.per_gallon") & (
        F.col("best.confidence") >= min_confidence
    )
    model_cents = F.when(is_accepted, F.col("best.amount_cents"))
    median_cents = train_mentions.agg(F.percentile_approx("phrase_cents", 0.5)).scalar()
    is_outlier = ~F.try_divide(
        F.coalesce("phrase_cents", model_cents), median_cents
    ).between(0.5, 2)
    return notices.select(
        "capture_id",
        "feed_id",
        "held_out",
        "phrase_cents",
        model_cents.alias("model_cents"),
        "best.confidence",
        "best.wording",
        F.coalesce(
            "phrase_cents", F.when(~is_outlier | (model_cents == 0), model_cents)
        ).alias("cents"),
        is_outlier.alias("unusual"),
    )


def _extract_amount_mentions(pages: DataFrame, cutoff: date, rules: Rules) -> DataFrame:
    """Return one row per amount, with feature ``tokens`` for its context words and order of magnitude."""
    text = F.col("text")
    notices = select_per_capture(
        with_text(filter_by_role(pages, REPORT)),
        "feed_id",
        (F.col("run_date") >= cutoff).alias("held_out"),
        first_price_match(text, rules).cents.alias("phrase_cents"),
        F.when(F.lower(text).rlike(_AMOUNT), _extract_amounts_with_context(text)).alias(
            "amounts"
        ),
    )
    excluded_words = F.lit(
        " ".join((*rules.price_phrases, rules.price_unit)).lower().split()
    )

    def tag_context(side: str) -> Column:
        words = F.filter(
            F.array_except(side, excluded_words), lambda word: ~_is_amount(word)
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{side}:"), word))

    magnitude = F.concat_ws(":", F.lit("digits"), F.floor(F.log10("amount_cents")))
    amount = F.col("amount")
    number = F.regexp_replace(amount, "[^0-9.]", "")
    cents = F.when(amount.rlike(_CENTS), number.try_cast("double")).otherwise(
        dollars_to_cents(number)
    )
    is_per_gallon = amount.endswith("cpg") | F.array_join("after", " ").rlike(
        _PER_GALLON
    )
    return (
        notices.select("*", F.inline("amounts"))
        .withColumns({"amount_cents": cents, "per_gallon": is_per_gallon})
        .withColumn(
            "tokens",
            F.concat(tag_context("before"), tag_context("after"), F.array(magnitude)),
        )
        .withColumn("wording", F.concat_ws(" ", "before", "amount", "after"))
        .drop("amounts", "amount", "before", "after")
    )


def _is_amount(token: Column) -> Column:
    return token.rlike("[0-9]")


def _extract_amounts_with_context(text: Column) -> Column:
    def extract_mentions(tokens: Column) -> Column:
        def build_mention(position: Column) -> Column:
            n_before = F.least(position, F.lit(_WORDS_BEFORE))
            return F.struct(
                position.alias("place"),
                tokens[position].alias("amount"),
                F.slice(tokens, position - n_before + 1, n_before).alias("before"),
                F.slice(tokens, position + 2, _WORDS_AFTER).alias("after"),
            )

        positions = F.transform(
            tokens, lambda token, position: F.when(_is_amount(token), position)
        )
        return F.transform(F.array_compact(positions), build_mention)

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_OR_AMOUNT), 0), extract_mentions
    )
