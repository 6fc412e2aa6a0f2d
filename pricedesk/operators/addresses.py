"""Resolve report URLs through redirect chains and previous-edition links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.functions.entities import with_decoded_columns
from pricedesk.functions.links import absolute_url, filter_usable_links, first_link
from pricedesk.functions.markup import page_links, with_hrefs
from pricedesk.functions.text import equals_ignore_case, null_if_empty
from pricedesk.operators.graphs import resolve_chains
from pricedesk.operators.latest import CAPTURE_ORDER, CHECK_ORDER, get_latest_records
from pricedesk.operators.pages import (
    REPORT,
    filter_ok_status,
    filter_by_role,
    with_site_root,
)
from pricedesk.rules import DEFAULT_RULES, Rules
from pricedesk.workspace import materialize

# HTTP status codes treated as redirects.
REDIRECT_STATUSES = (301, 302, 303, 307)


def resolve_redirects(checks: DataFrame) -> DataFrame:
    """Return the final URL and redirect count for each checked URL, using the latest check per URL."""
    target = F.when(
        F.col("status").isin(*REDIRECT_STATUSES), null_if_empty(F.col("moved_to"))
    )
    edges = get_latest_records(
        checks.select(F.col("url").alias("node"), *CHECK_ORDER, target.alias("next")),
        ["node"],
        CHECK_ORDER,
    )
    return resolve_chains(edges).select(
        F.col("node").alias("url"),
        F.col("end").alias("final_url"),
        F.col("hops").cast("int"),
        F.col("end").isNull().alias("looped"),
    )


def repair_source_links(sources: DataFrame, redirects: DataFrame) -> DataFrame:
    """Add ``current_url`` (null for redirect loops) and ``state`` to source links from ``resolve_redirects`` output."""
    state = (
        F.when(F.col("looped").isNull(), "unchecked")
        .when(F.col("looped"), "looped")
        .when(F.col("hops") > 0, "moved")
        .otherwise("unchanged")
    )
    current_url = F.when(F.col("looped").isNull(), F.col("url")).otherwise(
        F.col("final_url")
    )
    joined = sources.dropna(subset="url").join(redirects, "url", "left")
    return joined.select(
        *sources.columns, current_url.alias("current_url"), state.alias("state")
    )


def edition_chains(
    pages: DataFrame, feeds: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each captured edition, find the oldest edition reachable by back links and its missing predecessor URL."""
    back_links = F.filter(
        page_links("html"),
        lambda link: equals_ignore_case(link.text, rules.previous_edition_text),
    )
    href = first_link(filter_usable_links(with_hrefs(back_links))).href
    captures = with_decoded_columns(
        filter_ok_status(filter_by_role(pages, REPORT)).dropna(subset="html"), href=href
    )
    latest_captures = get_latest_records(
        captures.select("url", "feed_id", *CAPTURE_ORDER, "href"),
        ["url"],
        CAPTURE_ORDER,
    )
    predecessor = absolute_url(F.col("href"), F.col("site_root")).alias("predecessor")
    editions = materialize(
        with_site_root(latest_captures, feeds).select("url", predecessor)
    )

    captured_urls = editions.select(
        F.col("url").alias("predecessor"), F.col("url").alias("next")
    )
    edges = editions.join(captured_urls, "predecessor", "left").select(
        F.col("url").alias("node"), "next"
    )
    return (
        resolve_chains(edges)
        .join(editions.toDF("end", "missing_url"), "end", "left")
        .select(
            F.col("node").alias("url"),
            F.col("end").alias("oldest_url"),
            F.col("hops").cast("int").alias("depth"),
            "missing_url",
        )
    )
