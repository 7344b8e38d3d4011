"""Property tests: exact rounding against fractions, text normalisation against Python,
the upsert against a plain-Python merge on random frames, and the HTTP fetcher's
request and error handling without a network."""

from __future__ import annotations

import io
import json
import urllib.error
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import exact_pct, normalize_text
from blotter.operators.merge import upsert
from blotter.sources import feed


def _python_pct(a: int, n: int):
    if n <= 0:
        return None
    q = Fraction(a * 100, n)
    sign = -1 if q < 0 else 1
    magnitude = Decimal(abs(q.numerator)) / Decimal(q.denominator)
    return float(sign * magnitude.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(0, 10**9)), min_size=1, max_size=60))
def test_exact_pct_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, n long")
    got = [r[0] for r in df.select(exact_pct(F.col("a"), F.col("n"))).collect()]
    assert got == [_python_pct(a, n) for a, n in pairs]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \tabcXYZé-1", max_size=12)), min_size=1,
                max_size=40))
def test_normalize_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalize_text(F.col("t"))).collect()]
    assert got == [None if t is None else " ".join(t.split()).upper() for t in texts]


def _merge(target, delta):
    """Plain-Python merge with the same rules (ties by id, then note)."""
    winners, delta_keys = {}, set()
    for k, i, v, note in delta:
        if k is None:
            continue
        delta_keys.add(k)
        if v is None:
            continue
        rank = (v, (i is not None, i or ""), (note is not None, note or ""))
        if k not in winners or rank > winners[k][0]:
            winners[k] = (rank, (k, i, v, note))
    out, target_keys = [], set()
    for k, i, v, note in target:
        target_keys.add(k)
        w = winners.get(k)
        if w and v is not None and w[1][2] > v:
            out.append(w[1])
        else:
            out.append((k, i, v, note))
    out += [row for row in delta if row[0] is None or row[0] not in target_keys]
    return sorted(out, key=repr)


ROW = st.tuples(st.sampled_from(["A", "B", "C", "D", None]), st.sampled_from(["1", "2", "3", None]),
                st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["x", "y", None]))


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, max_size=12), st.lists(ROW, max_size=12))
def test_upsert_matches_python_merge(spark, target, delta):
    schema = "case_number string, id string, updated_on int, note string"
    got = upsert(spark.createDataFrame(target, schema), spark.createDataFrame(delta, schema))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _merge(target, delta)


class _Response(io.BytesIO):
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_http_fetcher_builds_the_page_request(monkeypatch):
    seen = {}

    def fake_urlopen(request, timeout):
        seen["url"], seen["timeout"] = request.full_url, timeout
        return _Response(json.dumps([{"id": "1"}]).encode())

    monkeypatch.setattr(feed.urllib.request, "urlopen", fake_urlopen)
    # Made-up endpoint; nothing is contacted.
    fetcher = feed.HttpFeedFetcher("https://feed.invalid/resource.json", timeout=180)
    assert fetcher.fetch(40000, 20000, "updated_on >= '2026-12-01T05:59:58.000'") == [{"id": "1"}]
    assert "%24limit=20000" in seen["url"] and "%24offset=40000" in seen["url"]
    assert "%24order=case_number%2Cid" in seen["url"] and "%24where=" in seen["url"]
    assert seen["timeout"] == 180


def test_http_errors_split_into_retryable_and_fatal(monkeypatch):
    fetcher = feed.HttpFeedFetcher("https://feed.invalid/resource.json")

    def timeout(request, timeout):
        raise urllib.error.URLError("timed out")

    monkeypatch.setattr(feed.urllib.request, "urlopen", timeout)
    with pytest.raises(feed.TransientFeedError):
        fetcher.fetch(0, 10, None)

    def server_error(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, None)

    monkeypatch.setattr(feed.urllib.request, "urlopen", server_error)
    with pytest.raises(feed.FeedPageError):
        fetcher.fetch(0, 10, None)
