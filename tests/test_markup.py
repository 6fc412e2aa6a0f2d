"""Tests for text and link extraction from synthetic and malformed HTML."""

from html import unescape
from html.entities import html5

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricedesk.functions.entities import decode_references
from pricedesk.functions.markup import page_links, page_text, with_hrefs
from tests.brute_force import Page
from tests.builders import evaluate

TEXT_CASES = {
    None: None,
    "": "",
    "<p> </p><!-- x -->": "",
    "<title>T</title>a<b>b</b>c": "T\na\nb\nc",
    "<p>&nbsp;one\r\n two&#160;</p>": "one\r\n two",
    "freight at < 9 cents, a<3": "freight at < 9 cents, a<3",
    "<img alt='a > b' title=\"<a>\">x": "x",
    "<p class=it's>x</p><p>y's": "x\ny's",
    "<SCRIPT>if(a<b){'</p>'}</Script >x<style>a>b{}</style><scripted>y": "x\ny",
    "a<!-- <p>b</p> -- c -->d<!-->e": "a\nd\ne",
    "<!DOCTYPE html><?xml version='1.0'?>x": "x",
    "Q&amp;amp;A &lt;b&gt; &#x24;&#36;&dollar; &#128200;": "Q&amp;A <b> $$$ 📈",
    "&am<i>p; AT&T &unknown; &copy 2024": "&am\np; AT&T &unknown; © 2024",
    'cut<a href="/x': "cut",
    "cut<!-- never closed": "cut",
    "cut<script>var x": "cut",
}
LINK_CASES = {
    "<a>none</a><a href>bare</a><a href=''></a>": [
        (None, "none"),
        ("", "bare"),
        ("", ""),
    ],
    "<a href/>x</a><a href title=t>y</a><a href= /z>z</a>": [
        ("", "x"),
        ("", "y"),
        ("/z", "z"),
    ],
    '<A data-href="/no"\n HREF = "/yes">x</A>': [("/yes", "x")],
    "<a title='href=\"/no\" >' href=/yes/>x</a>": [("/yes/", "x")],
    '<a hreflang=en href=" /a " href="/b">x</a>': [(" /a ", "x")],
    '<a href="?a=1&amp;b=2&copy=3&amp;amp;">x</a>': [("?a=1&b=2&copy=3&amp;", "x")],
    "<a href=1> <b>Dai</b>ly\n&nbsp;North<!-- c --> </a>": [("1", "Daily North")],
    "<a href=1>one<li><a href=2>two</li> end": [("1", "one"), ("2", "two end")],
    "<!-- <a href=1>x</a> --><script>'<a href=2>'</script><img alt='<a href=3>'><abbr>x</abbr>": [],
    "<a href=1>x<script>'</a>'</script>y</a >z": [("1", "xy")],
    "<a href=1>x</a><a href='2": [("1", "x")],
}
FRAGMENTS = [
    *(
        "<p>",
        "</p>",
        "<br/>",
        "<B class='a>b'>",
        "</a>",
        "</A>",
        "<a>",
        "<article>",
        "<!-- <a href=c> -->",
    ),
    *(
        '<a href="/x?a=1&amp;b">',
        "<A title='>' HREF=/y>",
        "<a data-href=n href = ''>",
        "<script>1<a</script>",
    ),
    *(
        "word",
        " ",
        "\n",
        "\xa0",
        "< 9",
        ">",
        "'",
        '"',
        "=",
        "&amp;",
        "&nbsp;",
        "&#65;",
        "&#x1F4C8;",
        "& ",
        "시황",
    ),
]


def links_of(html):
    return with_hrefs(page_links(html))


def test_page_text(spark):
    assert (
        dict(zip(TEXT_CASES, evaluate(spark, page_text, list(TEXT_CASES))))
        == TEXT_CASES
    )


def test_page_links(spark):
    result = evaluate(spark, links_of, list(LINK_CASES))
    assert {
        html: [(link.href, link.text) for link in links]
        for html, links in zip(LINK_CASES, result)
    } == LINK_CASES


def test_decode_references_matches_html_unescape(spark):
    code_points = [0, 9, 65, 127 + 1, 150, 159, 255, 0xD800, 0x1F4C8, 0x110000, 10**30]
    texts = [f"x&{name} y" for name in html5] + [
        template.format(n) for n in code_points for template in ("&#{};", "&#x00{:X} ")
    ]
    assert evaluate(spark, decode_references, texts) == list(map(unescape, texts))


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    pages=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join),
        min_size=50,
        max_size=50,
    )
)
def test_extraction_matches_reference_parser_on_random_html(spark, pages):
    parsed = list(map(Page, pages))
    assert evaluate(spark, page_text, pages) == [page.text for page in parsed]
    result = evaluate(spark, links_of, pages)
    assert [[(link.href, link.text) for link in links] for links in result] == [
        page.links for page in parsed
    ]


def test_large_and_pathological_pages_are_fully_parsed(spark):
    n = 100_000
    prefixes = [
        "<p>x</p>" * n,
        " " * n,
        "< " * n,
        f"<!--{'- ' * n}-->",
        f"<i {'a=1 ' * n}>",
        f"<script>{'<' * n}</script>",
    ]
    pages = [f"{prefix}<a href=/end>end</a>" for prefix in (*prefixes, "&a" * n)]
    assert evaluate(spark, lambda html: page_text(html).endswith("end"), pages) == [
        True
    ] * len(pages)
    assert evaluate(spark, lambda html: links_of(html).href, pages) == [["/end"]] * len(
        pages
    )
