"""The live paged feed as a Spark data source.

Pages are fetched on executors, several offsets to a task, with retries for server errors,
HTTP 429 and network failures (linear backoff); authentication errors are
not retried. Every attempt becomes one row shaped like ``feed_pages``, so a
failed page comes back as data, never as a task failure, and the load can
keep the unbroken prefix of good pages. The response text is stored as
received; the API key is read on the executor from an environment variable,
never passed in options or stored URLs.

The fetch function is pluggable (``fetcher`` option, ``module:function``):
it takes ``(offset, length, options)`` and returns ``(http_status, body)``,
with a null status for a network failure. The default performs an HTTP GET.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gridledger.schemas import FEED_PAGES_SCHEMA

API_KEY_VARIABLE = "GRIDLEDGER_FEED_API_KEY"
MAX_RETRIES = 3
BACKOFF_SECONDS = 1.5
TIMEOUT_SECONDS = 30.0
RETRY_STATUSES = (429,)


def http_fetch(offset: int, length: int, options: dict) -> tuple[int | None, str | None]:
    """GET one page of the feed: daily frequency, the three measures, newest period first."""
    params = {
        "frequency": "daily",
        "data[0]": "capacity",
        "data[1]": "outage",
        "data[2]": "percentOutage",
        "sort[0][column]": "period",
        "sort[0][direction]": "desc",
        "offset": offset,
        "length": length,
    }
    key = os.environ.get(API_KEY_VARIABLE)
    if key:
        params["api_key"] = key
    url = options["url"] + "?" + urllib.parse.urlencode(params)
    timeout = float(options.get("timeout", TIMEOUT_SECONDS))
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None


def _resolve(name: str | None):
    if not name:
        return http_fetch
    module, _, func = name.partition(":")
    return getattr(importlib.import_module(module), func)


class PagePartition(InputPartition):
    """The offsets that one task fetches, one after another."""

    def __init__(self, offsets: range):
        super().__init__(offsets)
        self.offsets = offsets


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.run_id = int(self.options["run_id"])
        self.length = int(self.options["page_length"])
        self.total = int(self.options["total"])
        self.start = int(self.options.get("start_offset", 0))

    def partitions(self) -> list[InputPartition]:
        tasks = int(self.options.get("tasks", 1))
        offsets = range(self.start, self.total, self.length)
        return [PagePartition(offsets[i::tasks]) for i in range(min(tasks, len(offsets)))]

    def read(self, partition: PagePartition) -> Iterator[tuple]:
        for offset in partition.offsets:
            for attempt, fetched_at, status, body in attempts(offset, self.length, self.options):
                # 2^33 pages of a run, up to 8 attempts each
                fetch_id = (self.run_id << 36) + offset // self.length * 8 + attempt - 1
                yield (fetch_id, self.run_id, offset, self.length, attempt, fetched_at, status, body)


def attempts(offset: int, length: int, options: dict) -> Iterator[tuple]:
    """Fetch a page until it arrives, fails for good, or has failed too often (at most 8 attempts)."""
    fetch = _resolve(options.get("fetcher"))
    retries = min(7, int(options.get("max_retries", MAX_RETRIES)))
    for attempt in range(1, retries + 2):
        status, body = fetch(offset, length, options)
        yield attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body
        retryable = status is None or 500 <= status <= 599 or status in RETRY_STATUSES
        if not retryable or attempt > retries:
            return
        time.sleep(float(options.get("backoff_seconds", BACKOFF_SECONDS)) * attempt)


class FeedDataSource(DataSource):
    """``spark.read.format("outage_feed")`` with options url, run_id, page_length, total, tasks."""

    @classmethod
    def name(cls) -> str:
        return "outage_feed"

    def schema(self):
        return FEED_PAGES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(FeedDataSource)


def fetch_pages(spark, run_id: int, page_length: int, total: int, start_offset: int = 0, **options):
    """Fetch a run's pages from ``start_offset`` to ``total`` as a ``feed_pages`` DataFrame.

    Read the result once (write it to the landing table): every action on the
    returned frame fetches again.
    """
    register(spark)
    reader = spark.read.format(FeedDataSource.name())
    opts = {"run_id": run_id, "page_length": page_length, "total": total, "start_offset": start_offset, **options}
    for key, value in opts.items():
        reader = reader.option(key, str(value))
    return reader.load()


class FeedUnavailable(RuntimeError):
    """The feed did not say how many rows it has."""


def total_rows(**options) -> int:
    """Ask the feed for its number of rows, with a page of one row."""
    *_, (_, _, status, body) = attempts(0, 1, {name: str(value) for name, value in options.items()})
    if status != 200 or body is None:
        raise FeedUnavailable(f"the request for the total ended with status {status}")
    try:
        return int(json.loads(body)["response"]["total"])
    except (ValueError, KeyError, TypeError) as exc:
        raise FeedUnavailable("the feed's total is missing or no whole number") from exc
