"""Plain-text searching and cleaning. Whitespace always means Unicode whitespace."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, and a regex matching any one of them.
WHITE_SPACE = "".join(
    map(
        chr,
        (
            *range(9, 14),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
SPACE = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def contains_ignore_case(text: Column, *substrings: str) -> Column:
    """Return whether the text contains any of the literal substrings, ignoring case."""
    return text.rlike("(?iu)" + "|".join(map(re.escape, substrings)))


def equals_ignore_case(text: Column, expected: str) -> Column:
    """Return whether the text equals the literal string, ignoring case."""
    return (F.length(text) == len(expected)) & text.rlike(
        rf"(?iu)\A{re.escape(expected)}\z"
    )


def extract_section(text: Column, heading: str) -> Column:
    """Return the text from the first ``heading`` onward, or '' if the heading is not found.

    Matching ignores case, and each space in the heading matches zero or more whitespace characters.
    """
    heading_pattern = f"{SPACE}*".join(map(re.escape, heading.split()))
    return F.regexp_extract(text, f"(?isu){heading_pattern}.*", 0)


def extract_between_markers(text: Column, start: str, end: str) -> Column:
    """Return the text between the first ``start`` and the next ``end``, ignoring case, or '' if either is missing."""
    # The trailing group is optional so that a missing end marker costs one pass, not one per start marker.
    return F.regexp_extract(
        text, f"(?isu){re.escape(start)}(?:(.*?){re.escape(end)})?", 1
    )
