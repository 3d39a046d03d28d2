"""URL rules against a plain loop over all of them."""

from __future__ import annotations

import random
import re

import pytest

from orderlens.llm import url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "a.org/x": "block", "org/": "allow", "net/es/ok": "allow"}


def slow_verdict(url, rules, default="allow"):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fitting = []
    for rule in rules:
        own, slash, start = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + start):
            fitting.append(rule)
    rule = max(fitting, key=len, default=None)
    return host, path, rule, rules[rule] if rule else default


@pytest.fixture(scope="module")
def urls():
    rng = random.Random(3)
    hosts = ["example.com", "www.example.com", "WWW.Example.COM", "m.www.example.com", "badexample.com", "x.net", "net", "a.org", "b.a.org", "ba.org", "host.tld", "É.com", "com:80", ""]
    paths = ["", "/", "/en/", "/en/1?x=/es/", "/en", "/es/ok/2", "/es/3#top", "/x", "/xy", "?q=/en/", "#/en/", "/a://b.com/en/"]
    out = [f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(600)]
    return [*out, None, "", "no scheme.com/en/", "://", "mailto:x@example.com", "http://example.com/en/" + "x" * 100_000, "http://" + "a." * 100_000 + "example.com/en/", "http://..com/"]


def test_rules_match_a_plain_loop(spark, urls):
    pages = spark.createDataFrame([(n, u, "clash") for n, u in enumerate(urls)] + [(None, None, None)], "page_id long, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge(pages, url_filter.rule_table(spark, RULES)).collect()}
    assert len(found) == len(urls) + 1
    for n, url in enumerate(urls):
        assert found[n] == slow_verdict(url, RULES), url


def test_cascade_is_exact(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "FIRST", (2, 1))  # many mistakes, so that several filters are needed
    universe = spark.range(3000).selectExpr("concat('k', id) as key")
    listed = universe.where("hash(key) % 7 = 0")
    cascade = url_filter.build_cascade(listed, universe)
    assert len(cascade) > 2
    found = universe.where(url_filter.is_listed(universe.key, cascade))
    assert sorted(found.collect()) == sorted(listed.collect())


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = url_filter.rule_table(spark, RULES).limit(0)
    assert tuple(url_filter.judge(pages, none).first()) == (1, "a.com", "/", None, "allow")
    assert url_filter.judge(pages.limit(0), url_filter.rule_table(spark, RULES)).count() == 0
