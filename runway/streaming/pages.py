"""Stream landed pages into raw and enriched flight tables, exactly once.

Landed pages arrive as Parquet files in a folder. Each streaming query reads
new files only, binds the records of usable pages and appends them to a
file sink. The checkpoint records which files each micro-batch read and the
sink's commit log records which output files belong to committed batches, so
a query that is stopped and restarted (or whose executors are lost) neither
skips nor repeats a page. With ``availableNow`` a run processes everything
landed so far and stops; a rerun with no new pages writes nothing.

Enrichment is row-local, so it runs inside the stream. Congestion counts need
every row of a schedule date and are refreshed in batch afterwards
(``runway.plans.incremental``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runway.config import DEFAULT_RULES, FeedRules
from runway.operators.enrich import enrich_flights
from runway.schemas import ENDPOINTS, FEED_PAGES_SCHEMA
from runway.session import pin_zone
from runway.sources import pages as PG


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming deployment: sinks and their checkpoints."""

    root: str

    def sink(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def page_stream(spark: SparkSession, pages_dir: str, max_files_per_trigger: int | None = None,
                file_glob: str = "*.parquet") -> DataFrame:
    """Landed pages as a stream: new Parquet files in ``pages_dir`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(FEED_PAGES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pages_dir)


def _start(df: DataFrame, layout: StreamLayout, name: str, available_now: bool,
           partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", layout.checkpoint(name)).option("path", layout.sink(name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_page_ingest(spark: SparkSession, pages_dir: str, layout: StreamLayout, available_now: bool = True,
                      max_files_per_trigger: int | None = None, file_glob: str = "*.parquet",
                      rules: FeedRules = DEFAULT_RULES) -> list[StreamingQuery]:
    """One streaming query per endpoint appending bound raw rows, plus one for
    pages that give no records (the quarantine).

    Raw rows keep ``page_uid`` and ``position`` so every record is traceable
    to its page.
    """
    pin_zone(spark, rules.zone)
    queries = []
    for endpoint, (_, _, table) in ENDPOINTS.items():
        stream = page_stream(spark, pages_dir, max_files_per_trigger, file_glob)
        queries.append(_start(PG.ingest_endpoint(stream, endpoint), layout, f"raw_{table}", available_now))
    stream = page_stream(spark, pages_dir, max_files_per_trigger, file_glob)
    queries.append(_start(PG.page_quarantine(stream), layout, "raw_page_quarantine", available_now))
    return queries


def start_enrichment(spark: SparkSession, pages_dir: str, layout: StreamLayout, rules: FeedRules = DEFAULT_RULES,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     file_glob: str = "*.parquet") -> StreamingQuery:
    """Enrich flight records as they stream in; appends 27-column enriched rows."""
    pin_zone(spark, rules.zone)
    stream = page_stream(spark, pages_dir, max_files_per_trigger, file_glob)
    enriched = enrich_flights(PG.ingest_endpoint(stream, "flights"), rules)
    return _start(enriched, layout, "enriched_flights", available_now)


def run_to_completion(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def read_sink(spark: SparkSession, layout: StreamLayout, name: str) -> DataFrame:
    """Committed rows of a sink (the sink's commit log hides partial batches)."""
    return spark.read.parquet(layout.sink(name))
