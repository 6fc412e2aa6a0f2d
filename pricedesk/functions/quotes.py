"""Price extraction from the text of daily reports and monthly notices."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricedesk.functions.columns import let, reusable
from pricedesk.functions.numbers import dollars_to_cents, parse_number
from pricedesk.functions.text import SPACE, extract_between_markers, extract_section
from pricedesk.rules import Rules

# Captures the label, low and high of a quote line such as 'January 310.00 to 315.00 delivered'.
QUOTE_LINE = (
    rf"\A{SPACE}*+([A-Za-z]++){SPACE}++([0-9.,]++){SPACE}++to{SPACE}++([0-9.,]++)"
)


def is_quote_line(line: Column) -> Column:
    """Return whether the line starts with a label and a low-to-high range."""
    return line.rlike(QUOTE_LINE)


def parse_quote_fields(line: Column) -> list[Column]:
    """Parse a quote line into label, low and high columns. Unparseable numbers become null."""
    return [
        F.regexp_extract(line, QUOTE_LINE, 1).alias("label"),
        parse_number(F.regexp_extract(line, QUOTE_LINE, 2)).alias("low"),
        parse_number(F.regexp_extract(line, QUOTE_LINE, 3)).alias("high"),
    ]


@reusable
def block_quotes(text: Column, rules: Rules) -> Column:
    """Extract (label, low, high) from each quote line in the product's per-gallon block, in page order.

    A line's index is its tenor, the number of delivery months ahead. The first block after the heading
    is used, so a heading without prices returns the next product's prices.
    """
    block = extract_between_markers(
        extract_section(text, rules.heading), rules.gallon_caption, rules.ton_caption
    )
    lines = F.filter(F.split(block, "\n"), is_quote_line)
    return F.transform(lines, lambda line: F.struct(*parse_quote_fields(line)))


@reusable
def first_price_match(text: Column, rules: Rules) -> Column:
    """Return a notice's contract price as (phrase, amount, cents), or null if no price follows a configured phrase.

    The highest-priority phrase wins regardless of position. The ``phrase`` field holds its first word.
    """
    matches = (
        _extract_price_after(text, phrase, rules.price_unit)
        for phrase in rules.price_phrases
    )
    return F.when(text.contains("$"), F.coalesce(*matches))


def _extract_price_after(text: Column, phrase: str, unit: str) -> Column:
    pattern = rf"(?iu){re.escape(phrase)}{SPACE}*+\$([0-9]++(?:\.[0-9]++)?){SPACE}*+{re.escape(unit)}"
    phrase_label = F.lit(phrase.split()[0]).alias("phrase")
    return let(
        F.regexp_extract(text, pattern, 1),
        lambda amount: F.when(
            amount != "",
            F.struct(
                phrase_label,
                amount.alias("amount"),
                dollars_to_cents(amount).alias("cents"),
            ),
        ),
    )
