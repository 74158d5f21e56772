"""Tests for URL filter rules against worked examples and reference SQL. All URLs are synthetic."""

import re
from collections import Counter

import pytest

from habitlens.llm import plans, url_filter
from tests.llm.corpus import PAGES_SCHEMA, to_row_multiset, make_df, write
from tests.support import assert_matches_sql, physical_plan

RULES = {
    "example.org": "block",
    "Example.org/wiki/": "allow",
    "example.org/w*ki/": "block",
    "example.org/wiki/C++": "allow",
    "ads*.test/": "block",
    "*/*track*": "block",
}
EXPECTED_RULE_MATCHES = {
    "http://example.org": "example.org",
    "http://a.EXAMPLE.org?x=/wiki/": "example.org",
    "http://example.org/wiki/Cats": "example.org/w*ki/",
    "http://example.org/wiki/C++17": "example.org/wiki/C++",
    "http://example.org/WIKI/": "example.org",
    "http://example.organic/": None,
    "http://myexample.org/": None,
    "http://examplexorg/example.org": None,
    "http://cdn.ads42.test/a": "ads*.test/",
    "http://ads/x.test/": None,
    "http://other.test/a/tracker.js": "*/*track*",
    "http://other.test/" + "long/" * 20_000: None,
    "example.org/wiki/": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("broadcast_bytes", [url_filter.MAX_BROADCAST_BYTES, 0])
def test_longest_matching_rule_takes_precedence(spark, broadcast_bytes):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(None, url) for url in EXPECTED_RULE_MATCHES] * 2,
        "host token target rule",
    )
    rules = url_filter.create_rules_df(spark, RULES | {"other.test": None})
    classified = url_filter.classify_urls(
        pages, rules.union(rules), "review", broadcast_bytes
    )
    expected = [
        (url, rule, RULES.get(rule, "review"), "extra")
        for url, rule in EXPECTED_RULE_MATCHES.items()
    ]
    assert to_row_multiset(classified, "url", "rule", "verdict", "target") == Counter(
        expected * 2
    )
    assert not re.search("Python|Arrow|Pandas|RDD", physical_plan(classified))


def test_rule_is_indexed_by_least_frequent_url_token(spark):
    rules = url_filter.create_rules_df(spark, {"a.b/c/open": "block", "*x*": "block"})
    pages = make_df(
        spark, PAGES_SCHEMA, enumerate(["x://a.b/c", "x://a/c/1", "x://a/c/2"])
    )
    index = url_filter.index_rules(rules, pages)
    assert to_row_multiset(index, "rule", "token") == Counter(
        [("a.b/c/open", "b"), ("*x*", "")]
    )


def test_url_filter_matches_reference_sql(spark, sample_dir, tmp_path):
    urls = [
        None,
        "",
        "net/",
        "://",
        "http://net",
        "http://net/",
        "HTTP://A.Example.NET/en/x?y#z",
    ]
    urls += [
        "a://example.net/EN/",
        "a://xexample.net/en/",
        "a://É.org/fr/",
        "a://x.net:80/",
    ]
    urls += [
        "a://x.com/?u=b://example.com/de/",
        "a://.example.com/de/\n",
        "a://x.net\n/",
    ]
    for data_dir in (
        sample_dir,
        write(tmp_path, "pages", PAGES_SCHEMA, list(enumerate(urls)) * 2),
    ):
        assert_matches_sql(
            plans.url_filter(spark, data_dir), data_dir, plans.URL_FILTER_SQL
        )
