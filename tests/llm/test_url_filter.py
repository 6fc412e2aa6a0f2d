"""Tests for URL filtering, checked against a brute-force match of every rule on every URL."""

import itertools
import re
from fnmatch import fnmatchcase

import pytest

from pricedesk.llm.queries import URL_RULES, url_verdicts
from pricedesk.llm.url_filter import RULE_SCHEMA, index_rules, apply_url_rules
from tests.comparing import assert_rows
from tests.llm.corpora import read_stored_rows, with_clashing_columns

RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def brute_force_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if (not domain or fnmatchcase(host, domain) or fnmatchcase(host, f"*.{domain}"))
        and fnmatchcase(path, f"{path_prefix}*")
    ]
    _, verdict, rule = max(matches, default=(0, "allow", None))
    return host, path, rule, verdict


def run_url_filter(spark, urls, rules=URL_RULES, **options):
    pages_df = with_clashing_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )
    return apply_url_rules(
        pages_df, spark.createDataFrame(list(rules), RULE_SCHEMA), **options
    )


def test_known_urls_match_expected_verdicts(spark):
    cases = {
        "http://a.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?q=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://net.example.org/x.net/": ("net.example.org", "/x.net/", None, "allow"),
        "x://É.org/fr/://net/": ("É.org", "/fr/://net/", "org/fr/", "allow"),
        "://a\nb.net/\n": ("a\nb.net", "/\n", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert_rows(
        run_url_filter(spark, cases).select(*RESULT_COLUMNS),
        [(page_id, *row) for page_id, row in enumerate(cases.values())],
    )


def test_wildcards_ties_and_tokenless_rules_match_brute_force(spark):
    rules = [
        ("ads*.site.com", "/", "block"),
        ("site.com", "/ne", "block"),
        ("site.com", "/ne", "allow"),
        ("site.com", "/ne", "allow"),
        ("", "/*/casino/", "block"),
        ("", "/a+b(", "block"),
        ("*", "/n*s", "allow"),
        ("org", "", "block"),
    ]
    hosts = (
        "site.com",
        "ads1.site.com",
        "x.ads.site.com",
        "bads.site.com",
        "siteXcom",
        "a.org",
        "org.uk",
        "",
    )
    paths = (
        "",
        "/",
        "/news",
        "/x/casino/1",
        "/casino/",
        "/a+b(c",
        "/aab(",
        "/" + "long/" * 20_000 + "casino/",
    )
    urls = [
        f"https://{host}{path}" for host, path in itertools.product(hosts, paths)
    ] * 2
    expected = [
        (page_id, *brute_force_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert_rows(run_url_filter(spark, urls, rules).select(*RESULT_COLUMNS), expected)


def test_skewed_urls_and_tokens_preserve_all_rows(spark, monkeypatch):
    monkeypatch.setattr("pricedesk.llm.url_filter._URLS_PER_LANE", 100)
    urls = [
        url
        for i in range(2500)
        for url in (None, "http://a.net/", f"http://{i}.example.net/en/")
    ]
    expected = [
        (page_id, *brute_force_verdict(url, URL_RULES))
        for page_id, url in enumerate(urls)
    ]
    assert_rows(run_url_filter(spark, urls).select(*RESULT_COLUMNS), expected)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [(token,) for token in ["net"] * 3 + ["example"] * 5 + ["en"] * 2],
        "token string",
    )
    rules = [
        ("example.net", "/en/", "allow"),
        ("example.net", "/en", "allow"),
        ("ex*", None, "block"),
    ]
    index_df = index_rules(
        spark.createDataFrame([*rules, ("net", "/", None)], RULE_SCHEMA), tokens_df
    )
    assert_rows(
        index_df.select("rule", "token"),
        [("example.net/en/", "en"), ("example.net/en", "net"), ("ex*", "")],
    )


def test_empty_inputs_and_passthrough_columns(spark):
    assert run_url_filter(spark, []).collect() == []
    [row] = run_url_filter(spark, ["http://a.net/"], [], default="block").collect()
    assert (row.rule, row.verdict, row.target, row["a.b"]) == (
        None,
        "block",
        "mine",
        "mine",
    )
    with pytest.raises(ValueError):
        run_url_filter(spark, [], default="maybe")


def test_query_on_sample_data_uses_no_python_udfs(spark, sample_dir, capsys):
    result_df = url_verdicts(spark, sample_dir)
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url")
    assert_rows(
        result_df,
        [(page_id, *brute_force_verdict(url, URL_RULES)) for page_id, url in pages],
    )
    result_df.explain()
    assert not re.search(
        "Python|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
