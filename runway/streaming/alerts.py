"""Watch landed pages as a stream and keep one alert per flight that is late.

The stream's state holds the earliest record that showed each flight as late,
so pages may land in any order, more than once, or after a restart: an earlier
record that lands later corrects the alert, and nothing else changes it. A
flight that recovers keeps its alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions.timestamps import parse_instant
from runway.operators.curate import with_row_rules
from runway.operators.enrich import RAW_LAST_UPDATED, enrich_flights
from runway.session import pin_zone
from runway.sources.pages import ingest_endpoint
from runway.sources.tables import Lakehouse, overwrite_table, table_exists
from runway.streaming.pages import StreamLayout, page_stream, run_to_completion

ALERTS = "late_flight_alerts"


def late_flights(pages: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """``id``, ``late_since`` and ``delay_minutes`` of every flight that some record shows as late.

    ``late_since`` is the time of the earliest such record, and the delay is that
    record's (the greatest, if several share the time). Records without an id or
    a readable time raise no alert. Works on a stream and on a table of pages.
    """
    records = with_row_rules(enrich_flights(ingest_endpoint(pages, "flights"), rules, (RAW_LAST_UPDATED,)), rules)
    late = records.where("flight_punctuality_status = 'Late' AND id IS NOT NULL").select(
        "id", parse_instant(F.col(RAW_LAST_UPDATED)).alias("since"), F.negative("delay_minutes").alias("early")).where("since IS NOT NULL")
    first = late.groupBy("id").agg(F.min(F.struct("since", "early")).alias("first"))
    return first.select("id", F.col("first.since").alias("late_since"), F.negative("first.early").alias("delay_minutes"))


def watch_late_flights(spark: SparkSession, pages_dir: str, layout: StreamLayout, lake: Lakehouse, rules: FeedRules = DEFAULT_RULES,
                       max_files_per_trigger: int | None = None, file_glob: str = "*.parquet") -> DataFrame:
    """Take all newly landed pages into the alerts table and return it.

    Every batch replaces the table by all alerts of the stream's state. A batch
    that breaks off while it writes is run again from the checkpoint, so no
    alert can be lost between the two. Before any page has landed the table is empty.
    """
    pin_zone(spark, rules.zone)
    lake.ensure_namespaces(spark)
    name = lake.table("curated", ALERTS)

    def store(alerts: DataFrame, _: int) -> None:
        overwrite_table(alerts.sparkSession, alerts, name)

    alerts = late_flights(page_stream(spark, pages_dir, max_files_per_trigger, file_glob), rules)
    writer = alerts.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", layout.checkpoint("late-flights"))
    run_to_completion([writer.trigger(availableNow=True).start()])
    if not table_exists(spark, name):
        overwrite_table(spark, spark.createDataFrame([], alerts.schema), name)
    spark.catalog.refreshTable(name.replace("`", ""))
    return spark.table(name)
