"""Enriched -> curated flights: traffic hour, congestion, delay and punctuality.

Congestion counts rows per (schedule date, traffic hour, terminal), NULL being
a group value. Instead of three window functions over the full rows (two
shuffles and three sorts of every wide row, with a hot hour landing in one
task), the counts come from a small profile: a partial-then-final aggregation
whose shuffle carries only per-group counts. The profile gets its airport and
daily maxima from windows over its own few rows and is joined back to every
row, broadcast by Spark when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions import punctuality as P
from runway.operators.joins import left_join_unique
from runway.session import run_location
from runway.schemas import CURATED_FLIGHT_COLUMNS

CONGESTION_KEYS = ["scheduleDate", "traffic_hour", "terminal"]


def with_row_rules(enriched: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Add the row-local curated columns (everything except the congestion counts)."""
    actual, estimated, scheduled = F.col("actualLandingTime"), F.col("estimatedLandingTime"), F.col("scheduleDateTime")
    df = enriched.withColumns({
        "traffic_time": P.traffic_time(F.col("flightDirection"), actual, estimated, scheduled),
        "flight_event_time": P.flight_event_time(actual, estimated, scheduled),
    })
    df = df.withColumns({
        "traffic_hour": P.traffic_hour(F.col("traffic_time")),
        "delay_minutes": P.delay_minutes(scheduled, F.col("flight_event_time")),
    })
    return df.withColumn(
        "flight_punctuality_status", P.punctuality_status(F.col("PublicFlightStates_abbrev"), F.col("delay_minutes"), rules)
    )


def congestion_profile(rows: DataFrame) -> DataFrame:
    """One row per (scheduleDate, traffic_hour, terminal) with its congestion measures.

    ``rows`` needs the three key columns. Output: terminal_polls, airport_polls
    and congestion_index (airport_polls over the busiest hour of the date).
    """
    counts = rows.groupBy(*CONGESTION_KEYS).agg(F.count(F.lit(1)).alias("terminal_polls"))
    hour = Window.partitionBy("scheduleDate", "traffic_hour")
    day = Window.partitionBy("scheduleDate")
    counts = counts.withColumn("airport_polls", F.sum("terminal_polls").over(hour))
    return counts.withColumn("congestion_index", F.col("airport_polls") / F.max("airport_polls").over(day))


def curate_flights(enriched: DataFrame, rules: FeedRules = DEFAULT_RULES, carry: tuple[str, ...] = (),
                   among: DataFrame | None = None) -> DataFrame:
    """The 35-column curated flights table; one row per enriched row.

    ``carry`` names extra input columns to keep after the 35. Congestion is
    counted among ``among``, enriched flights that include these, if given.
    """
    base = with_row_rules(enriched, rules)
    return with_congestion(base, base if among is None else with_row_rules(among, rules)).select(*CURATED_FLIGHT_COLUMNS, *carry)


def with_congestion(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """Add the congestion measures to ``rows``, counted among ``counted``; both need the three key columns."""
    profile = congestion_profile(counted.select(*CONGESTION_KEYS)).select(
        *CONGESTION_KEYS,
        F.col("airport_polls").alias("no_flights_in_airport"),
        F.col("terminal_polls").alias("no_flights_in_terminal"),
        "congestion_index",
    )
    # Stored first, so that Spark knows the small table's size when it plans the join.
    stored = run_location(rows.sparkSession, "congestion-profile")
    profile.write.parquet(stored)
    return left_join_unique(rows, rows.sparkSession.read.parquet(stored), CONGESTION_KEYS, null_safe=True)
