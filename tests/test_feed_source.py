"""The paged feed reader: pages read in parallel, each record once, retries with backoff,
failure after the last attempt, and page numbering checked against a plain sort."""

from __future__ import annotations

import http.client
import io
import json
import os
import tempfile
from collections import Counter

import pytest

from blotter.sources import feed, paging


def _records(n):
    # Made-up feed records for the test: case numbers deliberately unordered, with gaps.
    return [
        {"id": str(1000 + i), "case_number": f"HX{(i * 37) % 101:05d}", "date": "2024-01-07T10:00:00.000",
         "arrest": "true" if i % 3 else "false", "latitude": "41.88" if i % 5 else None}
        for i in range(n)
    ]


# A feed, made up for the test, that serves all records of one file in pages.
FILE_FEED = """
import json

class FileFeed:
    def __init__(self, path):
        self.path = path

    def records(self, where):
        since = where.split("'")[1] if where else ""
        with open(self.path) as fh:
            found = [r for r in map(json.loads, fh) if (r.get("updated_on") or "") >= since]
        return sorted(found, key=lambda r: (r.get("case_number") or "", r.get("id") or ""))

    def count(self, where):
        return len(self.records(where))

    def fetch(self, offset, limit, where):
        return self.records(where)[offset:offset + limit]
"""


@pytest.fixture
def served(spark, tmp_path, monkeypatch):
    """Writes records into the made-up feed's file; returns the arguments to read it with."""
    (tmp_path / "file_feed.py").write_text(FILE_FEED)
    monkeypatch.syspath_prepend(tmp_path)
    spark.sparkContext.addPyFile(str(tmp_path / "file_feed.py"))

    def serve(lines):
        (tmp_path / "feed.json").write_text("".join(line + "\n" for line in lines))
        return "file_feed:FileFeed", {"path": str(tmp_path / "feed.json")}

    return serve


def test_pages_are_read_in_parallel_each_record_once(spark, served):
    records = _records(45)
    df = feed.read_feed(spark, *served(map(json.dumps, records)), page_size=20)
    assert df.rdd.getNumPartitions() == 4  # three pages and the check past the end
    rows = df.collect()
    assert sorted(r["id"] for r in rows) == sorted(r["id"] for r in records)
    by_page = {}
    for r in rows:
        by_page.setdefault(r["page_offset"], []).append(r["case_number"])
    assert sorted(by_page) == [0, 20, 40]
    assert [len(by_page[p]) for p in (0, 20, 40)] == [20, 20, 5]
    assert max(by_page[0]) <= min(by_page[20]) and max(by_page[20]) <= min(by_page[40])


def test_records_past_the_expected_count_fail_the_job(spark, served):
    df = feed.read_feed(spark, *served(map(json.dumps, _records(45))), total_rows=30, page_size=20)
    with pytest.raises(Exception, match="past the expected"):
        df.collect()


class _Flaky:
    def __init__(self, failures):
        self.failures = failures
        self.calls = 0

    def fetch(self, offset, limit, where):
        self.calls += 1
        if self.calls <= self.failures:
            raise feed.TransientFeedError("connection reset")
        return [{"id": "1"}]


def test_retry_waits_one_then_two_seconds():
    waits = []
    fetcher = _Flaky(failures=2)
    assert feed.fetch_with_retry(fetcher, 0, 20, None, sleep=waits.append) == [{"id": "1"}]
    assert waits == [1, 2]


def test_page_failing_every_attempt_raises_after_five():
    waits = []
    fetcher = _Flaky(failures=99)
    with pytest.raises(feed.FeedPageError, match="5 attempts"):
        feed.fetch_with_retry(fetcher, 40, 20, None, sleep=waits.append)
    assert fetcher.calls == 5 and waits == [1, 2, 4, 8]


def test_number_pages_agrees_with_a_plain_sort(spark):
    rows = [(f"C{(i * 7919) % 1000:04d}" if i % 13 else None, str(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "case_number string, id string").repartition(7)
    paged = paging.number_pages(df, page_size=64).collect()
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1]))
    page_of = {r[1]: 64 * (n // 64) for n, r in enumerate(expected)}
    assert {r["id"]: r["page_offset"] for r in paged} == page_of


def test_read_pages_reads_arrays_with_absent_keys(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    # Made-up page of two records; the second lacks most keys.
    with open(os.path.join(folder, "page-0.json"), "w") as fh:
        json.dump([{"id": "1", "case_number": "HX1", "arrest": "true"}, {"id": "2"}], fh)
    df = feed.read_pages(spark, folder)
    got = {r["id"]: (r["case_number"], r["arrest"]) for r in df.collect()}
    assert got == {"1": ("HX1", "true"), "2": (None, None)}


def test_incomplete_pages_fail_the_job(spark, served):
    with pytest.raises(Exception, match="holds 5 records, not 20"):
        feed.read_feed(spark, *served(map(json.dumps, _records(45))), total_rows=60, page_size=20).collect()


def test_a_truncated_response_is_worth_a_retry(monkeypatch):
    class Truncated(io.BytesIO):
        def read(self, *args):
            raise http.client.IncompleteRead(b"[{")

    monkeypatch.setattr(feed.urllib.request, "urlopen", lambda *a, **k: Truncated())
    with pytest.raises(feed.TransientFeedError):
        feed.HttpFeedFetcher("http://feed.invalid").fetch(0, 20, None)


def test_arrivals_move_no_record_to_another_page(spark):
    def pages(rows, starts):
        df = spark.createDataFrame(rows, "case_number string, id string").repartition(5)
        return Counter(map(tuple, paging.key_pages(df, starts).collect()))

    # Made-up keys, many of them equal, some null.
    rows = [(f"C{(i * 7919) % 90:03d}" if i % 13 else None, str(i % 40) if i % 7 else None) for i in range(600)]
    starts = paging.page_starts(spark.createDataFrame(rows, "case_number string, id string"), page_size=50)
    arrivals = [("C0", None), (None, None), ("Z", "1"), ("C045", "5"), ("C045", "5")]
    before, after = pages(rows, starts), pages(rows + arrivals, starts)
    assert not before - after and (after - before).total() == len(arrivals)

    def key(row):
        return tuple((v is not None, v or "") for v in row)

    bounds = sorted({key(row) for row in sorted(rows, key=key)[::50]})
    for *row, page in after.elements():
        assert page == max(0, sum(start <= key(row) for start in bounds) - 1)
