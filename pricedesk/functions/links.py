"""Filtering and ranking of a page's links.

Each page's links are kept in a single array in document order, so selecting among them needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricedesk.functions.columns import reusable
from pricedesk.functions.markup import page_links, with_hrefs
from pricedesk.functions.text import SPACE, contains_ignore_case
from pricedesk.rules import Rules

# The keyword that precedes an issue number, and the keywords that mark a corrected issue.
ISSUE_WORD = "issue"
REISSUE_WORDS = ("reissue", "revised")


def issue_number(text: Column) -> Column:
    """Extract the first number directly after 'issue', or return 0 if it is missing or overflows a bigint."""
    digits = F.regexp_extract(text, f"(?i){ISSUE_WORD}{SPACE}*([0-9]+)", 1)
    return F.coalesce(F.concat(F.lit("0"), digits).try_cast("bigint"), F.lit(0))


def is_reissue(text: Column) -> Column:
    """Return whether the link text indicates a corrected issue."""
    return contains_ignore_case(text, *REISSUE_WORDS)


def absolute_url(href: Column, site_root: Column) -> Column:
    """Prepend the site root, if known, to an href that starts with '/'. An empty href becomes null."""
    return F.when(href.startswith("/"), F.concat_ws("", site_root, href)).when(
        href != "", href
    )


def extract_site_root(url: Column) -> Column:
    """Return the scheme and host of a URL, or '' if it has no scheme."""
    return F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*", 0)


def filter_by_title(links: Column, title: str) -> Column:
    """Keep links whose text contains the title, ignoring case."""
    return F.filter(links, lambda link: contains_ignore_case(link.text, title))


def filter_usable_links(links: Column) -> Column:
    """Keep links whose href and text are both non-empty."""
    return F.filter(links, lambda link: (link.href != "") & (link.text != ""))


def filter_attachments(links: Column, extension: str) -> Column:
    """Keep links that have an href and contain the file extension in their href or text (case-sensitive)."""
    return F.filter(
        links,
        lambda link: link.href.isNotNull()
        & (link.href.contains(extension) | link.text.contains(extension)),
    )


def limit_links(links: Column, limit: int) -> Column:
    """Return the first ``limit`` links."""
    return F.slice(links, 1, limit)


def first_link(links: Column) -> Column:
    """Return the first link, or null if there is none."""
    return F.get(links, 0)


@reusable
def first_titled_href(links: Column, title: str) -> Column:
    """Return the href of the first ``page_links`` entry matching the title. A match without an href is not skipped."""
    return first_link(with_hrefs(limit_links(filter_by_title(links, title), 1))).href


@reusable
def rank_issues(links: Column, rules: Rules) -> Column:
    """Return the weekly issues in a search page's ``page_links`` as (pos, href, issue, is_reissue), best first.

    Only the top search results are candidates, and unusable links count toward that limit. The highest
    issue number ranks first, with ties going to reissues and then to the earlier link.
    """
    candidates = limit_links(
        filter_by_title(links, rules.weekly_title), rules.weekly_candidates
    )
    issues = F.transform(
        filter_usable_links(with_hrefs(candidates)),
        lambda link: F.struct(
            issue_number(link.text).alias("issue"),
            is_reissue(link.text).alias("is_reissue"),
            (-link.pos).alias("earliness"),
            link.pos.alias("pos"),
            link.href.alias("href"),
        ),
    )
    return F.sort_array(issues, asc=False)


@reusable
def attachment_links(html: Column, rules: Rules) -> Column:
    """Extract the workbook links from a report page."""
    return filter_attachments(with_hrefs(page_links(html)), rules.attachment_extension)
