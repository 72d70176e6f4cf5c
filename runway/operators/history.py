"""Dimension versions over time, and the names that were valid at a flight's scheduled time.

Polls repeat a dimension's records again and again. A version begins where a
record's texts differ from those of the poll before it and lasts until the next
version begins; missing from a poll ends nothing. Polls may be given in any
order: they are sorted by the time of the poll, not of landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.functions import destinations as D
from runway.functions.text import trim_spaces
from runway.functions.timestamps import minute_text_to_instant

VERSION_TEXTS = ("iata", "icao", "publicName", "longDescription", "shortDescription", "country")
VERSION_COLUMNS = ("endpoint", "code", *VERSION_TEXTS, "valid_from", "valid_to")


def dimension_versions(polls: DataFrame) -> DataFrame:
    """One row per version of every endpoint and code, with the time it was valid; ``valid_to`` is NULL for the last.

    Codes are trimmed and upper-cased and texts trimmed before they are
    compared. Of several records of one poll the last landed counts. NULL equals
    NULL, but not an empty text.
    """
    keys = ("endpoint", "code")
    texts = F.struct(*[trim_spaces(F.col(c)).alias(c) for c in VERSION_TEXTS])
    states = polls.select("endpoint", F.upper(trim_spaces(F.col("code"))).alias("code"), "polled_at", "record_uid", texts.alias("texts")) \
        .groupBy(*keys, "polled_at").agg(F.max_by("texts", "record_uid").alias("texts"))
    by_time = Window.partitionBy(*keys).orderBy("polled_at")
    begins = states.withColumn("before", F.lag("texts").over(by_time)).where(~F.col("texts").eqNullSafe(F.col("before")))
    return begins.select(*keys, "texts.*", F.col("polled_at").alias("valid_from"), F.lead("polled_at").over(by_time).alias("valid_to"))


def _name_of(flights: DataFrame, versions: DataFrame, endpoint: str, code: Column, name: Column, as_name: str) -> DataFrame:
    """Add the name that ``code`` had at the scheduled time; versions do not overlap, so no row is repeated."""
    side = versions.where(F.col("endpoint") == endpoint).select(
        F.col("code").alias("_code"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), name.alias(as_name))
    at = F.col("_scheduled")
    valid = (code == F.col("_code")) & (at >= F.col("_from")) & (F.col("_to").isNull() | (at < F.col("_to")))
    return flights.join(side, valid, "left").drop("_code", "_from", "_to")


def names_as_of(flights: DataFrame, versions: DataFrame) -> DataFrame:
    """Airline, aircraft and destination names of enriched flights (with ``last_stop``) as of their scheduled time.

    NULL where the flight lacks the key or the time, or no version was valid yet.
    """
    df = flights.withColumn("_scheduled", minute_text_to_instant(F.col("scheduleDateTime")))
    df = _name_of(df, versions, "airlines", F.col("airlineCode").cast("string"), F.col("publicName"), "airline_name")
    df = _name_of(df, versions, "aircrafttypes", F.upper(F.concat("iataMain", F.lit("/"), "iataSub")), F.col("longDescription"),
                  "aircraft_description")
    df = _name_of(df, versions, "destinations", D.iata_normalize(F.col("last_stop")), D.english_name(D.name_parts(F.col("publicName"))),
                  "destination_english")
    return df.select("id", "scheduleDateTime", "airline_name", "aircraft_description", "destination_english")
