"""Fetching, landing and whole feed cycles on recorded replies; no request leaves the machine.

Page bodies, the address and the credentials are made up for the test.
"""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from runway.plans import feed
from runway.sources import feed_api
from runway.sources.pages import spread_pages
from runway.sources.tables import Lakehouse


def lake_of(spark, scratch_dir, tag):
    lake = Lakehouse.fresh(scratch_dir, tag)
    lake.ensure_namespaces(spark)
    return lake


def recording(spark):
    at = dt.datetime(2026, 3, 29, 1, 30, 0, 123456, tzinfo=dt.timezone.utc)
    flight = {"id": "900", "flightDirection": "A", "lastUpdatedAt": "2026-03-02T10:00:00Z", "scheduleDateTime": "2026-03-02T09:00:00Z",
              "scheduleDate": "2026-03-02"}
    rows = [(1, "flights", 0, at, 200, json.dumps({"flights": [flight, flight]})), (2, "flights", 0, at, 429, None), (3, "airlines", 0, at, 200, "{tr"),
            (4, "airlines", 1, at, 200, json.dumps({"airlines": [{"nvls": 7, "publicName": "New"}]})), (5, "flights", 1, at, None, None)]
    return spark.createDataFrame(rows, "page_uid long, endpoint string, page int, fetched_at timestamp, http_status int, body string")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_every_request_leaves_its_reply(spark, scratch_dir, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        requests, lake = recording(spark), lake_of(spark, scratch_dir, f"land_{zone[:2].lower()}")
        for _ in range(2):
            landed = feed.land_pages(spark, lake, requests, feed_api.RecordedTransport())
        assert landed.drop("error").exceptAll(requests).count() == 0 and landed.count() == 5
        errors = {r.page_uid: r.error for r in landed.collect()}
        assert errors[1] is None and errors[3] is None and errors[2] and errors[5]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_live_requests_repeat_and_keep_credentials_to_headers(monkeypatch):
    monkeypatch.setenv("FLIGHT_API_ID", "made-up-id")
    monkeypatch.setenv("FLIGHT_API_KEY", "made-up-key")
    asked = []

    def ask(self, url):
        asked.append(url)
        return (200, "{}", None) if len(asked) == 3 else (503, "busy", "HTTP status 503")

    monkeypatch.setattr(feed_api.HttpTransport, "_ask", ask)
    transport = feed_api.HttpTransport("https://feed.invalid/api/", pause=0)
    reply = transport.fetch({"page_uid": 1, "endpoint": "flights", "page": 2})
    assert (reply.http_status, reply.body, reply.error) == (200, "{}", None)
    assert asked == ["https://feed.invalid/api/flights?page=2"] * 3
    assert transport.headers() == {"Accept": "application/json", "ResourceVersion": "v4", "app_id": "made-up-id", "app_key": "made-up-key"}
    assert "made-up" not in repr(transport) + repr(reply)


def test_requests_cover_every_endpoint_once(spark):
    planned = feed_api.plan_requests(spark, pages=3)
    assert planned.count() == 12 == planned.select("page_uid").distinct().count() == planned.select("endpoint", "page").distinct().count()


def test_pages_of_one_file_are_read_by_many_tasks(spark):
    # Pages made up for the test.
    pages = spark.range(200).select(F.col("id").alias("page_uid"), F.lit("flights").alias("endpoint"), F.lit(200).alias("http_status"),
                                    F.lit('{"flights": [{"id": "1"}]}').alias("body")).coalesce(1)
    tasks = spread_pages(pages).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 200
