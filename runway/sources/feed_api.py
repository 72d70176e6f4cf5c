"""Fetch pages of the flight feed on the executors and land every reply.

A cycle starts from a table of requests: ``page_uid``, ``endpoint`` and
``page``. The requests are spread over tasks by endpoint and page range, each
task asks a transport for its pages in turn, and every reply becomes one row,
failed ones included. A request keeps its ``page_uid`` however often a lost
task is run again, and Spark commits one attempt of each task only, so a
request leaves one landed row.

``HttpTransport`` asks the live feed. ``RecordedTransport`` replays replies that
travel with the requests, for runs without a network. Credentials come from
environment variables of the executors; they are sent as headers and appear in
no row, option or message.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.schemas import ENDPOINTS

REPLY_SCHEMA = "page_uid long, endpoint string, page int, fetched_at timestamp, http_status int, body string, error string"
_REPLY_ARROW = pa.schema([("page_uid", pa.int64()), ("endpoint", pa.string()), ("page", pa.int32()), ("fetched_at", pa.timestamp("us", "UTC")),
                          ("http_status", pa.int32()), ("body", pa.string()), ("error", pa.string())])
#: Statuses after which a request is worth repeating.
RETRY_STATUSES = (429, 500, 502, 503, 504)


class Reply(NamedTuple):
    """What came back for one request; ``error`` is None for status 200 only."""

    fetched_at: dt.datetime
    http_status: int | None
    body: str | None
    error: str | None


class Transport(Protocol):
    """Answers requests inside tasks. ``request`` holds the request's columns."""

    def fetch(self, request: dict) -> Reply: ...


def _error(status: int | None, text: str = "") -> str | None:
    return None if status == 200 else text or f"HTTP status {status}"


@dataclass(frozen=True)
class HttpTransport:
    """Asks the live feed; repeats failed requests with growing pauses."""

    base_url: str
    version: str = "v4"
    id_env: str = "FLIGHT_API_ID"
    key_env: str = "FLIGHT_API_KEY"
    timeout: float = 30.0
    retries: int = 3
    pause: float = 1.0

    def headers(self) -> dict[str, str]:
        held = {"Accept": "application/json", "ResourceVersion": self.version}
        if os.environ.get(self.id_env) and os.environ.get(self.key_env):
            held |= {"app_id": os.environ[self.id_env], "app_key": os.environ[self.key_env]}
        return held

    def fetch(self, request: dict) -> Reply:
        url = f"{self.base_url.rstrip('/')}/{request['endpoint']}?page={request['page']}"
        for attempt in range(self.retries + 1):
            status, body, error = self._ask(url)
            if status is not None and status not in RETRY_STATUSES or attempt == self.retries:
                break
            time.sleep(min(self.pause * 2 ** attempt, 30))
        return Reply(dt.datetime.now(dt.timezone.utc), status, body, error)

    def _ask(self, url: str) -> tuple[int | None, str | None, str | None]:
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=self.headers()), timeout=self.timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace"), _error(reply.status)
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace") or None, _error(exc.code)
        except OSError as exc:
            return None, None, f"no reply: {type(exc).__name__}"


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the reply that each request carries in ``fetched_at``, ``http_status`` and ``body``."""

    columns: tuple[str, ...] = field(default=("fetched_at", "http_status", "body"))

    def fetch(self, request: dict) -> Reply:
        at, status, body = (request[c] for c in self.columns)
        return Reply(at, status, body, _error(status))


def plan_requests(spark: SparkSession, pages: int = 1, endpoints: tuple[str, ...] = tuple(ENDPOINTS)) -> DataFrame:
    """Requests for the first ``pages`` pages of every endpoint, each with a new ``page_uid`` that repeated tasks keep."""
    now = time.time_ns() // 1_000_000 << 20
    rows = [(now + i, endpoint, page) for i, (endpoint, page) in enumerate((e, p) for e in endpoints for p in range(pages))]
    return spark.createDataFrame(rows, "page_uid long, endpoint string, page int")


def fetch_pages(requests: DataFrame, transport: Transport, tasks: int = 16) -> DataFrame:
    """One reply per request. At most ``tasks`` requests are under way at once, which a rate limit may call for."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                row = {k: request[k] for k in ("page_uid", "endpoint", "page")} | transport.fetch(request)._asdict()
                yield pa.RecordBatch.from_pylist([row], schema=_REPLY_ARROW)

    return requests.repartitionByRange(tasks, F.col("endpoint"), F.col("page"), F.col("page_uid")).mapInArrow(fetch, REPLY_SCHEMA)
