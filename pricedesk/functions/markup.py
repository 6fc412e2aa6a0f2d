"""Text and link extraction from HTML pages.

Captured pages are rarely well formed, so they are parsed as a flat sequence of text and markup rather
than as a tree. Repeated groups are possessive and unclosed constructs extend to the end of the page,
so a page of any size or structure is parsed in one pass, without backtracking or recursion.

Text and hrefs are entity-decoded, so their columns must be added with ``entities.with_decoded_columns``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricedesk.functions.columns import let, reusable
from pricedesk.functions.entities import decode_references
from pricedesk.functions.text import normalize_whitespace, strip

_NAME_END = r"(?![^\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*"?|'[^']*'?|[^\s>]*)"""
_TAG_REST = rf"[^>=]*(?:=\s*{_ATTRIBUTE_VALUE}[^>=]*)*+>?"
_COMMENT = r"!--(?:-?>|(?:[^-]+|-(?!->))*+(?:-->)?)"
_SCRIPT_OR_STYLE = "|".join(
    rf"(?i:{name}){_NAME_END}{_TAG_REST}(?:[^<]+|<(?!/(?i:{name}){_NAME_END}))*+"
    for name in ("script", "style")
)
# Matches the markup after '<'. The first two alternatives are only a fast path for the most common tags.
_MARKUP_BODY = rf"/[a-z]\w*>|[a-rt-z]\w*>|{_COMMENT}|{_SCRIPT_OR_STYLE}|/?[A-Za-z]{_TAG_REST}|[!?][^>]*>?"

_MARKUP = f"<(?:{_MARKUP_BODY})"
_TEXT_NODE = rf"(?:{_MARKUP}\s*)*+([^<]*(?:<(?![!?]|/?[A-Za-z])[^<]*)*+)"

# Skip everything up to the next link, then capture its opening tag and its content.
_LINK_NAME = f"[aA]{_NAME_END}"
_LINK = (
    rf"\G(?>[^<]*)(?:<(?!{_LINK_NAME})(?:{_MARKUP_BODY}|)[^<]*)*+"
    rf"(<[aA](?>{_TAG_REST})(?<=>)[^<]*(?:<(?!/?{_LINK_NAME})(?:{_MARKUP_BODY}|)[^<]*)*+)"
)

# Skip the opening tag's other attributes, then capture the href value regardless of quoting style.
_HREF_NAME = r"(?i:href)(?![^\s/>=])"
_HREF = (
    rf"\A<[aA](?:[\s/]+|(?!{_HREF_NAME})[^>][^\s/>=]*(?:\s*=\s*{_ATTRIBUTE_VALUE})?)*+{_HREF_NAME}"
    r"""(?:\s*=\s*["']?)?+((?<=")[^"]*|(?<=')[^']*|(?<=[=\s])[^\s>]*|)"""
)


@reusable
def page_text(html: Column) -> Column:
    """Return the page's text nodes, decoded and stripped, one per line. Comments, scripts and styles are ignored."""
    nodes = F.transform(
        F.regexp_extract_all(html, F.lit(_TEXT_NODE), 1),
        lambda node: strip(decode_references(node)),
    )
    return F.array_join(F.array_remove(nodes, ""), "\n")


def extract_link_elements(html: Column) -> Column:
    """Extract the raw HTML of every ``a`` element in document order. An unclosed element ends at the next link."""
    return F.regexp_extract_all(html, F.lit(_LINK), 1)


def link_href(element: Column) -> Column:
    """Return the decoded href of a link element: null if missing, '' if empty."""
    hrefs = F.regexp_extract_all(element, F.lit(_HREF), 1)
    return F.get(
        F.transform(hrefs, lambda href: decode_references(href, in_attribute=True)), 0
    )


def link_text(element: Column) -> Column:
    """Return the decoded text of a link element, with nested tags removed and whitespace normalized."""
    return normalize_whitespace(
        let(F.regexp_replace(element, _MARKUP, ""), decode_references)
    )


@reusable
def page_links(html: Column) -> Column:
    """Return the page's links as an array of (pos, text, element). Filter it before calling ``with_hrefs``."""
    return F.transform(
        extract_link_elements(html),
        lambda element, pos: F.struct(
            pos.alias("pos"), link_text(element).alias("text"), element.alias("element")
        ),
    )


def with_hrefs(links: Column) -> Column:
    """Convert links from ``page_links`` to (pos, href, text) structs."""
    return F.transform(
        links,
        lambda link: F.struct(
            link.pos.alias("pos"),
            link_href(link.element).alias("href"),
            link.text.alias("text"),
        ),
    )
