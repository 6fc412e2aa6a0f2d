"""Decoding of HTML character references according to the HTML standard.

The standard defines over two thousand named references. Inlining that lookup table in every decoding expression would
dominate the query plan, so expressions reference a column that ``with_decoded_columns`` fills from a scalar subquery.
"""

from __future__ import annotations

from functools import lru_cache
from html import unescape
from html.entities import html5, name2codepoint

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TABLE = "named_references"

# Legacy entity names that are valid without a semicolon, sorted longest first so the longest match wins.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
_ENTITY_BODY = "#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]++;"
_TEXT_TOKEN = f"[^&]+|&(?:{_ENTITY_BODY}|{_LEGACY_ENTITY_NAMES})?"
# In a URL such as '?page=2&copy=1', '&copy' is a query parameter, not a copyright sign.
_ATTRIBUTE_TOKEN = (
    f"[^&]+|&(?:{_ENTITY_BODY}|(?:{_LEGACY_ENTITY_NAMES})(?![=A-Za-z0-9]))?"
)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# All named references as one string of ' &name;=character' entries, which is far cheaper to serialize with
# every task than a map. It is searched from the end, so the commonly used HTML 4 names go last.
_ENTITIES_BY_PRIORITY = sorted(
    html5,
    key=lambda name: (
        name.rstrip(";") not in name2codepoint,
        not name.endswith(";"),
        html5[name],
    ),
)
_NAMED_ENTITY_LOOKUP = "".join(
    f" &{name}={html5[name]}" for name in reversed(_ENTITIES_BY_PRIORITY)
)
# Numeric references 128 to 159 map to Windows-1252 characters.
_WINDOWS_1252 = _quote_sql_string(
    "".join(unescape(f"&#{code};") for code in range(128, 160))
)

_DECODE_TOKEN_SQL = f"""
piece -> CASE
    WHEN NOT startswith(piece, '&') THEN piece
    WHEN piece IN ('&', '&amp;') THEN '&'
    WHEN startswith(piece, '&#') THEN transform(
        array(try_cast(coalesce(
            conv(regexp_extract(piece, '[xX]0*([0-9a-fA-F]{{1,6}});?$'), 16, 10), regexp_extract(piece, '#([0-9]+)')
        ) AS int)),
        code -> CASE
            WHEN code >= 128 AND code < 160 THEN substring({_WINDOWS_1252}, code - 127, 1)
            WHEN code > 0 AND code < {0xD800} OR code > {0xDFFF} AND code <= {0x10FFFF}
                THEN decode(unhex(lpad(hex(code), 8, '0')), 'UTF-32')
            ELSE '\N{REPLACEMENT CHARACTER}'
        END
    )[0]
    ELSE transform(
        array(substring_index({_TABLE}, concat(' ', piece, '='), -1)),
        rest -> if(startswith(rest, ' '), piece, substring_index(rest, ' ', 1))
    )[0]
END
"""


def with_decoded_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions use ``decode_references``, such as page text and links."""
    return (
        df.withColumn(_TABLE, _table(df.sparkSession.sparkContext))
        .withColumns(columns)
        .drop(_TABLE)
    )


@lru_cache(maxsize=1)
def _table(application: SparkContext) -> Column:
    return (
        SparkSession.active()
        .createDataFrame(pa.table({"entries": [_NAMED_ENTITY_LOOKUP]}))
        .scalar()
    )


def decode_references(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric character references in a single pass: '&amp;lt;' becomes '&lt;'.

    Only valid in expressions passed to ``with_decoded_columns``.
    """
    tokens = F.regexp_extract_all(
        text, F.lit(_ATTRIBUTE_TOKEN if in_attribute else _TEXT_TOKEN), 0
    )
    decoded = F.array_join(
        F.call_function("transform", tokens, F.expr(_DECODE_TOKEN_SQL)), ""
    )
    return F.when(text.contains("&"), decoded).otherwise(text)
