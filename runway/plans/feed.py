"""Whole runs of the feed: fetch and land pages, append their records, and bring all later layers up to date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.plans.incremental import incremental_refresh
from runway.plans.ingestion import INGEST_LOG, backfill_raw_tables, raw_ingestion
from runway.plans.refine import enriched_to_curated, promote_dimensions, raw_to_enriched, rebuild_enriched_destinations
from runway.plans.reports import feed_pages, fresh_lake
from runway.session import pin_zone
from runway.sources.feed_api import RecordedTransport, Transport, fetch_pages
from runway.sources.pages import ingest_endpoint, spread_pages
from runway.sources.tables import Lakehouse, append_evolve, table_exists

LANDED = "landed_pages"
FINISHED = "finished_landings"
LANDED_COLUMNS = ("page_uid", "endpoint", "page", "fetched_at", "http_status", "body", "error")
# Curated table -> endpoint whose records it grows by.
CURATED_ENDPOINTS = {"flights_curated": "flights", "airlines_curated": "airlines", "aircraftType_curated": "aircrafttypes",
                     "destinations_curated": "destinations"}


def land_pages(spark: SparkSession, lake: Lakehouse, requests: DataFrame, transport: Transport) -> DataFrame:
    """Make all requests that have no landed reply yet and land every reply; returns the table of landed pages.

    The replies of one run form a partition of their own, so that a cycle reads
    only what has not been taken to the later layers.
    """
    pin_zone(spark)
    lake.ensure_namespaces(spark)
    name = lake.table("raw", LANDED)
    if table_exists(spark, name):
        requests = requests.join(spark.table(name).select("page_uid"), "page_uid", "left_anti")
    append_evolve(spark, fetch_pages(requests, transport).withColumn("landing", F.lit(uuid.uuid4().hex)), name, ("landing",))
    return spark.table(name).select(*LANDED_COLUMNS)


def _unfinished(spark: SparkSession, lake: Lakehouse) -> list[str]:
    """Landings that no cycle has finished: this run's, and those of runs that broke off."""
    found = spark.table(lake.table("raw", LANDED)).select("landing").distinct()
    if table_exists(spark, lake.table("raw", FINISHED)):
        found = found.join(spark.table(lake.table("raw", FINISHED)), "landing", "left_anti")
    return [r["landing"] for r in found.collect()]


def run_feed_cycle(spark: SparkSession, lake: Lakehouse, requests: DataFrame, transport: Transport,
                   rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Fetch, land and ingest pages of all endpoints, then refresh the enriched and curated layers.

    Every step can be repeated: landed requests are not made again, records that
    are stored are not appended again, and only at the very end are the landed
    pages marked as finished. A cycle that breaks off anywhere is completed by
    the next one. Flights are recomputed for the schedule dates touched, the
    small dimensions in full. Pages without records go to the quarantine table.

    Returns per curated table its rows before and after, those added, and for
    flights the schedule dates among them.
    """
    land_pages(spark, lake, requests, transport)
    landings = _unfinished(spark, lake)
    pages = spread_pages(spark.table(lake.table("raw", LANDED)).where(F.col("landing").isin(landings)).select(*LANDED_COLUMNS))
    raw_ingestion(spark, pages, lake)
    flights = ingest_endpoint(pages, "flights")
    incremental_refresh(spark, lake, flights, rules)
    rebuild_enriched_destinations(spark, lake, rules)
    promote_dimensions(spark, lake)

    log = spark.table(lake.table("raw", INGEST_LOG)).join(pages.select("page_uid"), "page_uid", "left_semi")
    # One number for each of the four endpoints, and one for the dates.
    added = {r["endpoint"]: r["n"] for r in log.groupBy("endpoint").agg(F.sum("records").alias("n")).collect()}
    dates = flights.select("scheduleDate").distinct().count()
    rows = []
    for table, endpoint in CURATED_ENDPOINTS.items():
        now, new = spark.table(lake.table("curated", table)).count(), added.get(endpoint, 0)
        rows.append((table, now - new, new, now, dates if endpoint == "flights" else None))
    if landings:
        append_evolve(spark, spark.createDataFrame([(x,) for x in landings], "landing string"), lake.table("raw", FINISHED))
    return spark.createDataFrame(rows, "table string, rows_before long, rows_added long, rows long, dates_touched long")


def live_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the recorded requests for feed pages and land every reply."""
    return land_pages(spark, fresh_lake(spark, "live-feed"), feed_pages(spark, tables_dir), RecordedTransport())


def feed_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all layers from the landed tables, then run one cycle over the recorded requests."""
    pin_zone(spark)
    lake = fresh_lake(spark, "feed-cycle")
    backfill_raw_tables(spark, tables_dir, lake)
    raw_to_enriched(spark, lake)
    enriched_to_curated(spark, lake)
    return run_feed_cycle(spark, lake, feed_pages(spark, tables_dir), RecordedTransport())
