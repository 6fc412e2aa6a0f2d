"""Apply URL allow and block rules using built-in Spark expressions.

Evaluating every rule's regex against every URL would be a cross join. Instead, each rule is indexed by whichever of
its literal tokens is least frequent among the URLs. Joining on a URL's tokens yields a few candidate rules, and only
their regexes are evaluated. The index is one side of a regular join, so the rule list can be any size.
Skewed token and URL join keys are salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedesk.operators.skew import prepare_for_skew_join, adaptive_salted_join
from pricedesk.workspace import materialize, scratch_tables

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_URL_PARTS = "://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# A rule's token is guaranteed to be a token of every matching URL only if it is not adjacent to a wildcard.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Added to every URL's tokens. Rules without a whole token are indexed under it.
_WILDCARD_TOKEN = ""
# Number of URLs per salt bucket. A token's rules are replicated once per bucket.
_URLS_PER_LANE = 1 << 16
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the best matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the URL's path. ``*``
    matches any characters within the host or path, and an empty or null host or path matches everything. The longest
    rule takes precedence; ties go to block rules, then to the last in alphabetical order. If no rule matches, the
    rule is null and the verdict is ``default``. Rules whose verdict is neither allow nor block are ignored.

    URLs are matched in full regardless of length. All rows are returned, including duplicates, and empty input gives
    empty output. Other columns are preserved unless their names collide with the output columns.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS, group_idx)
        for group_idx in (1, 2)
    )
    parsed = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("original"),
        _lower_ascii(host).alias("host"),
        path.alias("path"),
    )
    parsed = parsed.withColumn("target", F.concat("host", "path"))
    with scratch_tables(pages.sparkSession) as store:
        url_tokens = _explode_tokens(
            store(parsed.select("target").distinct()), F.col("target"), _TOKEN
        )
        best_matches = materialize(
            adaptive_salted_join(
                url_tokens,
                store(index_rules(rules, url_tokens)),
                "token",
                lane_rows=_URLS_PER_LANE,
                store=store,
            )
            .filter(F.regexp_like("target", F.col("pattern")))
            .groupBy("target")
            .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
        )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return adaptive_salted_join(parsed, best_matches, "target", "left").select(
        "original.*", "host", "path", "best.rule", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent token in ``url_tokens``, returning (rule, verdict, pattern, token).

    Ties are broken by longest token.
    """
    host = _lower_ascii(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    host_pattern = F.when(host == "", "[^/]*").otherwise(
        F.concat(F.lit(r"(?:[^/]*\.)?"), _wildcard_to_pattern(host, "[^/]*"))
    )
    pattern = F.concat(
        F.lit("(?s)^"),
        host_pattern,
        F.lit("(?![^/])"),
        _wildcard_to_pattern(path, ".*"),
    )
    compiled_rules = rules.filter(F.col("verdict").isin(*VERDICTS)).select(
        F.concat(host, path).alias("rule"), "verdict", pattern.alias("pattern")
    )
    sort_key = F.struct(
        F.col("token") == _WILDCARD_TOKEN,
        F.coalesce("count", F.lit(0)),
        -F.length("token"),
        "token",
    )
    return (
        _explode_tokens(compiled_rules, F.concat("rule", F.lit("*")), _WHOLE_TOKEN)
        .join(
            prepare_for_skew_join(url_tokens.groupBy("token").count()), "token", "left"
        )
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min_by("token", sort_key).alias("token"))
    )


def _explode_tokens(df: DataFrame, text: Column, token_pattern: str) -> DataFrame:
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(token_pattern), 0))
    return df.withColumn("token", F.explode(F.array_append(tokens, _WILDCARD_TOKEN)))


def _wildcard_to_pattern(text: Column, wildcard_pattern: str) -> Column:
    escaped = F.regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard_pattern))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
