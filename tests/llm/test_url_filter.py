"""Rules for web addresses, against trying every rule on every address.  All addresses are made up."""

from __future__ import annotations

import random

import pytest

from blotter.llm import jobs, url_filter
from blotter.llm.url_filter import UrlRule

URLS = [None, "", "no scheme", "https://", "http://EXAMPLE.com", "http://example.com/", "https://www.Example.com/en/1?x=/fr/#a",
        "https://example.com/english", "https://notexample.com/en/", "https://a.example.com/en/x", "ftp://example.net/fr/9#top",
        "https://example.net?u=http://example.com/en/", "https://x.net/es/", "https://x.net/Es/", "https://my-casino.example.org/",
        "https://casinos-r-us.example.org/en", "https://occasional.example.org/casino", "https://ads.example.org", "x://a://b/c"]


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.judge(pages, rules, ["page_id"]).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    return {r.page_id: r for r in rows}


def fits(rule: UrlRule, host: str, path: str) -> bool:
    """A rule without special signs, read without tokens or regular expressions."""
    name, slash, start = rule.pattern.partition("/")
    return (host == name or host.endswith("." + name)) and (not slash or path.startswith("/" + start))


def test_longest_site_rule_wins(spark):
    found = judged(spark, URLS, jobs.SITE_RULES)
    for i, url in enumerate(URLS):
        host, path = url_filter.split_url(url or "")
        fitting = [r for r in jobs.SITE_RULES if fits(r, host, path)]
        best = max(fitting, key=lambda r: len(r.pattern), default=None)
        assert (found[i].host, found[i].path) == (host, path)
        assert found[i].pattern == (best.pattern if best else None), url
        assert found[i].allow == (best.allow if best else None)
    assert (found[6].host, found[6].path, found[6].pattern) == ("www.example.com", "/en/1", "www.example.com/en/")
    assert found[4].pattern is None  # without a path no rule for a section fits


def test_index_finds_what_all_rules_find(spark):
    rng = random.Random(1)
    names = ["a", "b", "ab", "com", "net"]
    rules = list({".".join(rng.choices(names, k=rng.randint(1, 3))) + rng.choice(["", "/", "/a", "/a/b"]) for _ in range(60)})
    rules = [UrlRule(pattern, rng.random() < 0.5, rng.randint(0, 1)) for pattern in rules]
    urls = ["http://" + ".".join(rng.choices(names, k=rng.randint(1, 4))) + rng.choice(["", "/", "/a", "/ab", "/a/b/c"])
            for _ in range(300)]
    found = judged(spark, urls, rules)
    for i, url in enumerate(urls):
        fitting = [(r.priority, len(r.pattern)) for r in rules if fits(r, *url_filter.split_url(url))]
        got = found[i]
        assert ((got.priority, len(got.pattern)) if got.pattern else None) == max(fitting, default=None), url


@pytest.mark.parametrize("url, blocked", [
    ("https://my-casino.example.org/", True), ("https://casino.example.org", True), ("https://www.x.ads/", True),
    ("https://occasional.example.org/casino", False), ("https://downloads.example.org/", False), ("mailto:ads", False)])
def test_unwanted_sites(url, blocked):
    index = url_filter.RuleIndex(url_filter.unwanted_sites(), {})
    assert (index.find(*url_filter.split_url(url)) is not None) == blocked


def test_rules_are_filed_under_their_rarest_whole_token():
    assert url_filter.literal_tokens("example.com/en/a") == ["example", "com", "en"]  # "a" may go on
    assert url_filter.literal_tokens("*shop.net") == ["net"]
    assert url_filter.literal_tokens("*shop*") == []
    index = url_filter.RuleIndex([UrlRule("example.com/en/"), UrlRule("*shop*")], {"example": 9, "com": 99, "en": 5})
    assert list(index.filed) == ["en"] and len(index.always) == 1
    index.find("www.other.com", "/fr/")
    assert list(index.compiled) == index.always  # no other expression was needed


def test_no_pages_and_too_many_rules(spark, monkeypatch):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge(pages, jobs.SITE_RULES, ["page_id"]).count() == 0
    monkeypatch.setattr(url_filter, "RULE_CHARS", 5)
    with pytest.raises(ValueError):
        url_filter.judge(pages, jobs.SITE_RULES, ["page_id"])
