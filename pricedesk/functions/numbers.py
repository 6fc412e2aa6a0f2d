"""Price parsing, conversion and formatting. Non-numeric text yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricedesk.functions.columns import let
from pricedesk.functions.text import SPACE, strip

# Placeholder shown in reports for a missing price.
MISSING = "N/A"

_INTEGER = "[+-]?[0-9]++"
_DECIMAL = rf"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE]{_INTEGER})?"
_INFINITY = float("inf")
# Doubles at or above this magnitude are integers, which Java may print with more digits than a round trip needs.
_LARGE_VALUE_THRESHOLD = 1e16


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite. Null input yields null."""
    return F.abs(value) < _INFINITY  # Spark sorts NaN above infinity.


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def is_valid_price(price: Column) -> Column:
    """Return whether the price is finite and positive."""
    return (price > 0) & (price < _INFINITY)


def parse_number(text: Column) -> Column:
    """Parse a number with optional thousands separators, such as '1,125.25'."""
    return F.replace(text, F.lit(",")).try_cast("double")


def cell_number(text: Column) -> Column:
    """Parse a sheet cell as a number. Unlike numbers in prose, cells with commas or footnote markers yield null."""
    return _cast_if_matches(text, _DECIMAL, "double")


def integer_key(text: Column) -> Column:
    """Parse the text as a bigint, ignoring surrounding whitespace. Return null if it is invalid."""
    return _cast_if_matches(text, _INTEGER, "bigint")


def midpoint(low: Column, high: Column) -> Column:
    """Return the unrounded mean of ``low`` and ``high``."""
    return (low + high) / 2


def safe_midpoint(low_text: Column, high_text: Column) -> Column:
    """Return the midpoint of two sheet cells, or null unless both are numeric."""
    return midpoint(cell_number(low_text), cell_number(high_text))


def array_median(values: Column) -> Column:
    """Return the median of an array's non-null values, or null if there are none."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.array_size(sorted_values)
        return midpoint(
            F.get(sorted_values, F.shiftright(size - 1, 1)),
            F.get(sorted_values, F.shiftright(size, 1)),
        )

    return let(F.sort_array(F.array_compact(values)), median_of_sorted)


def dollars_to_cents(amount: Column) -> Column:
    """Convert a dollar amount string to cents, rounding half up to two places using decimal arithmetic."""
    exact_cents = (amount.try_cast("decimal(30,4)") * 100).cast("double")
    return F.coalesce(exact_cents, amount.try_cast("double") * 100)


def format_fixed_decimal(value: Column, scale: int) -> Column:
    """Format with exactly ``scale`` decimals (at most six), rounding half away from zero. Return null if not finite."""
    rounded_text = value.try_cast(f"decimal(38,{scale})").cast("string")
    large_value_text = F.concat(
        _format_large_number(value), F.lit(f"{0:.{scale}f}"[1:])
    )
    return F.when(F.abs(value) < _LARGE_VALUE_THRESHOLD, rounded_text).when(
        is_finite(value), large_value_text
    )


def plain_decimal(value: Column) -> Column:
    """Format the value without an exponent or trailing fractional zeros, as in '310' and '310.5'."""
    digits = F.regexp_replace(
        value.try_cast("decimal(38,18)").cast("string"), r"\.?0+\z", ""
    )
    return F.when(value == 0, "0").otherwise(
        F.coalesce(digits, format_fixed_decimal(value, 0))
    )


def fill_missing(text: Column) -> Column:
    """Replace null with the missing-price placeholder."""
    return F.coalesce(text, F.lit(MISSING))


def _format_large_number(value: Column) -> Column:
    """Format a large value with the fewest digits that round-trip to the same double, right-padded with zeros."""

    def expand_scientific(scientific: Column) -> Column:
        length = F.substring_index(scientific, "e", -1).cast("int") + F.when(
            value < 0, 2
        ).otherwise(1)
        return F.rpad(
            F.replace(F.substring_index(scientific, "e", 1), F.lit(".")), length, "0"
        )

    candidates = F.array(
        *(F.format_string(f"%.{decimals}e", value) for decimals in (14, 15, 16))
    )
    return let(
        F.get(
            F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
        ),
        expand_scientific,
    )


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast the text only if it matches ``pattern``, since Spark's cast also accepts values such as '1d' and 'NaN'.

    Surrounding whitespace is rare, so only padded values are stripped.
    """
    is_exact_match = text.rlike(rf"\A{pattern}\z")
    is_padded_match = text.rlike(rf"\A{SPACE}*+{pattern}{SPACE}*+\z")
    return (
        F.when(is_exact_match, text)
        .when(is_padded_match, strip(text))
        .try_cast(data_type)
    )
