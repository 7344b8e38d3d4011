"""Reading the paged incident feed in parallel.

The feed serves records in pages (``limit``/``offset``, ordered by case number
then id, optionally filtered by a cursor on the update time).  Instead of one
process fetching page after page, ``read_feed`` plans one Spark task per page
through a Python data source: every task fetches its own page, retrying
connection errors and timeouts with waits of 1, 2, 4 and 8 seconds, and the
job fails if a page still fails, so nothing partial is ever published.  The
page count comes from the feed's row count; one extra task checks that no
record lies past it.

A fetcher is named by an import path and built on the executors from JSON
arguments, so no client object has to be shipped from the driver.
:class:`HttpFeedFetcher` speaks the feed's HTTP query interface.

Landed pages are read by ``read_pages`` with Spark's own JSON reader.
"""

from __future__ import annotations

import http.client
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from blotter.config import ship_package
from blotter.schemas import FEED_RECORD_SCHEMA
from blotter.sources.paging import PAGE_ORDER, PAGE_SIZE

# Waits between the attempts of one page: five attempts in all.
RETRY_WAITS = (1, 2, 4, 8)

FEED_PAGE_SCHEMA = T.StructType(
    FEED_RECORD_SCHEMA.fields + [T.StructField("page_offset", T.LongType())])


class TransientFeedError(Exception):
    """A failure worth retrying: no answer, a dropped connection, a timeout."""


class FeedPageError(Exception):
    """A page that could not be read; the job fails."""


# ------------------------------------------------------------------ fetchers


class HttpFeedFetcher:
    """Pages from the feed's HTTP interface (JSON arrays of records)."""

    def __init__(self, url: str, app_token: str | None = None, timeout: float = 180.0):
        self.url = url
        self.app_token = app_token
        self.timeout = timeout

    def _get(self, params: dict) -> list:
        query = urllib.parse.urlencode(params)
        request = urllib.request.Request(f"{self.url}?{query}")
        if self.app_token:
            request.add_header("X-App-Token", self.app_token)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return json.loads(response.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            raise FeedPageError(f"feed answered {err.code} for {params}") from err
        except (OSError, http.client.HTTPException, ValueError) as err:
            # No answer, a dropped connection, or a response that broke off.
            raise TransientFeedError(str(err)) from err

    def count(self, where: str | None) -> int:
        params = {"$select": "count(*) AS n"}
        if where:
            params["$where"] = where
        return int(self._get(params)[0]["n"])

    def fetch(self, offset: int, limit: int, where: str | None) -> list[dict]:
        params = {"$limit": limit, "$offset": offset, "$order": ",".join(PAGE_ORDER)}
        if where:
            params["$where"] = where
        return self._get(params)


def build_fetcher(spec: str, args: dict):
    """Instantiate ``module:Class`` with keyword arguments."""
    module_name, _, class_name = spec.partition(":")
    return getattr(importlib.import_module(module_name), class_name)(**args)


def fetch_with_retry(fetcher, offset: int, limit: int, where: str | None,
                     waits: Sequence[float] = RETRY_WAITS, sleep=time.sleep) -> list[dict]:
    """Fetch one page; transient errors are retried after each wait in ``waits``."""
    for attempt in range(len(waits) + 1):
        try:
            return fetcher.fetch(offset, limit, where)
        except TransientFeedError as err:
            if attempt == len(waits):
                raise FeedPageError(
                    f"page at offset {offset} failed after {attempt + 1} attempts: {err}") from err
            sleep(waits[attempt])
    raise AssertionError("unreachable")


# ------------------------------------------------------------------ data source


class PagePartition(InputPartition):
    def __init__(self, offset: int, check_empty: bool = False):
        super().__init__(offset)
        self.offset = offset
        self.check_empty = check_empty


def _record_tuple(record: dict, offset: int) -> tuple:
    values = []
    for field in FEED_RECORD_SCHEMA.fields:
        value = record.get(field.name)
        if field.name == "location" and isinstance(value, dict):
            value = tuple(
                None if value.get(f.name) is None else str(value.get(f.name))
                for f in field.dataType.fields)
        elif value is not None and field.name != "location":
            value = str(value)
        values.append(value)
    values.append(offset)
    return tuple(values)


class FeedPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.total_rows = int(options["total_rows"])
        self.page_size = int(options.get("page_size", PAGE_SIZE))
        self.where = options.get("where") or None
        self.fetcher_spec = options["fetcher"]
        self.fetcher_args = json.loads(options.get("fetcher_args", "{}"))
        self.waits = tuple(json.loads(options.get("retry_waits", json.dumps(RETRY_WAITS))))

    def partitions(self) -> list[PagePartition]:
        pages = -(-self.total_rows // self.page_size)
        parts = [PagePartition(i * self.page_size) for i in range(pages)]
        parts.append(PagePartition(pages * self.page_size, check_empty=True))
        return parts

    def read(self, partition: PagePartition) -> Iterator[tuple]:
        fetcher = build_fetcher(self.fetcher_spec, self.fetcher_args)
        records = fetch_with_retry(fetcher, partition.offset, self.page_size, self.where,
                                   self.waits)
        if partition.check_empty:
            if records:
                raise FeedPageError(
                    f"{len(records)} records lie past the expected {self.total_rows}")
            return
        expected = min(self.page_size, self.total_rows - partition.offset)
        if len(records) != expected:
            beyond = "past the expected" if len(records) > expected else "not"
            raise FeedPageError(f"page at offset {partition.offset} holds {len(records)} records, {beyond} {expected}")
        for record in records:
            yield _record_tuple(record, partition.offset)


class FeedPagesSource(DataSource):
    """``spark.read.format("feed_pages")``: one task per feed page."""

    @classmethod
    def name(cls) -> str:
        return "feed_pages"

    def schema(self):
        return FEED_PAGE_SCHEMA

    def reader(self, schema) -> FeedPagesReader:
        return FeedPagesReader(self.options)


def read_feed(
    spark: SparkSession,
    fetcher: str,
    fetcher_args: dict,
    total_rows: int | None = None,
    since: str | None = None,
    page_size: int = PAGE_SIZE,
    retry_waits: Sequence[float] = RETRY_WAITS,
) -> DataFrame:
    """All feed records (optionally only those matching the filter ``since``) with
    the offset of their page, read one page per task.

    ``total_rows`` defaults to the feed's own count for the filter.
    """
    if total_rows is None:
        total_rows = build_fetcher(fetcher, fetcher_args).count(since)
    ship_package(spark)
    spark.dataSource.register(FeedPagesSource)
    reader = (
        spark.read.format("feed_pages")
        .option("fetcher", fetcher)
        .option("fetcher_args", json.dumps(fetcher_args))
        .option("total_rows", str(total_rows))
        .option("page_size", str(page_size))
        .option("retry_waits", json.dumps(list(retry_waits)))
    )
    if since:
        reader = reader.option("where", since)
    return reader.load()


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed pages (each file a JSON array of records) with the feed's schema.

    Absent keys read as NULL; every field stays text.
    """
    return spark.read.schema(FEED_RECORD_SCHEMA).option("multiLine", True).json(path)
