"""Dimension checks and the star join of curated flights to airlines, aircraft
types and destinations.

Dimension tables are appended polls of slowly changing lists, so keys repeat.
Before joining, each key is collapsed to one row whose attributes take the
smallest non-NULL value by code point, which keeps the join one-to-at-most-one
and the flight row count unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions import destinations as D
from runway.operators.joins import left_join_unique


def airline_names(airlines: DataFrame) -> DataFrame:
    """nvls -> airline_name."""
    return airlines.filter(F.col("nvls").isNotNull()).groupBy(F.col("nvls").alias("airlineCode")).agg(
        F.min("publicName").alias("airline_name")
    )


def aircraft_descriptions(aircraft_types: DataFrame) -> DataFrame:
    """(iataMain, iataSub) -> aircraft_description."""
    return aircraft_types.filter(F.col("iataMain").isNotNull() & F.col("iataSub").isNotNull()) \
        .groupBy("iataMain", "iataSub").agg(F.min("longDescription").alias("aircraft_description"))


def destination_attributes(destinations: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned airport code -> destination_country, destination_english."""
    parts = D.name_parts(F.col("publicName"))
    cleaned = destinations.select(
        D.iata_normalize(F.col("iata")).alias("last_stop"),
        D.country_normalize(F.col("country"), rules).alias("country"),
        D.english_name(parts).alias("english"),
    )
    return cleaned.filter(F.col("last_stop").isNotNull()).groupBy("last_stop").agg(
        F.min("country").alias("destination_country"), F.min("english").alias("destination_english")
    )


def star_join(curated: DataFrame, airlines: DataFrame, aircraft_types: DataFrame, destinations: DataFrame,
              rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Attach dimension attributes to every curated row (needs ``last_stop``).

    The collapsed dimensions are small beside the flights, so Spark broadcasts
    them and leaves the wide flight side where it is.
    """
    df = left_join_unique(curated, airline_names(airlines), ["airlineCode"])
    df = left_join_unique(df, aircraft_descriptions(aircraft_types), ["iataMain", "iataSub"])
    return left_join_unique(df, destination_attributes(destinations, rules), ["last_stop"])


def dimension_conflicts(airlines: DataFrame, aircraft_types: DataFrame, destinations: DataFrame) -> DataFrame:
    """Dimension keys whose repeated rows disagree.

    Distinct full rows are counted by grouping on every column, so NULL equals
    NULL and nothing is trimmed.
    """
    def conflicts(name: str, df: DataFrame, key) -> DataFrame:
        keyed = df.withColumn("_key", key).filter(F.col("_key").isNotNull())
        distinct_rows = keyed.groupBy("_key", *df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct_rows.groupBy("_key").agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        return per_key.filter(F.col("distinct_rows") > 1).select(
            F.lit(name).alias("dimension"), F.col("_key").alias("key"), "rows", "distinct_rows"
        )

    return conflicts("airlines", airlines, F.col("nvls").cast("string")).unionByName(
        conflicts("aircraft_types", aircraft_types, F.concat(F.col("iataMain"), F.lit("/"), F.col("iataSub")))
    ).unionByName(conflicts("destinations", destinations, D.iata_normalize(F.col("iata"))))


def unmatched_references(curated: DataFrame, airlines: DataFrame, aircraft_types: DataFrame,
                         destinations: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Per reference, rows with a NULL key, rows with an unknown key and their distinct flights.

    ``curated`` needs ``last_stop``.
    """
    marked = star_join(
        curated.select("id", "airlineCode", "iataMain", "iataSub", "last_stop"),
        airlines.select("nvls", "publicName").withColumn("publicName", F.coalesce("publicName", F.lit(""))),
        aircraft_types.select("iataMain", "iataSub", "longDescription")
        .withColumn("longDescription", F.coalesce("longDescription", F.lit(""))),
        destinations.select("iata", "country", "publicName")
        .withColumn("country", F.coalesce("country", F.lit(""))),
        rules,
    )
    refs = [
        ("airline", F.col("airlineCode").isNull(), F.col("airline_name").isNull()),
        ("aircraft_type", F.col("iataMain").isNull() | F.col("iataSub").isNull(), F.col("aircraft_description").isNull()),
        ("destination", F.col("last_stop").isNull(), F.col("destination_country").isNull()),
    ]
    stacked = marked.select("id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("reference"), null_key.alias("null_key"), (~null_key & missing).alias("unmatched"))
        for name, null_key, missing in refs
    ])).alias("r")).select("id", "r.*")
    return stacked.groupBy("reference").agg(
        F.count_if(F.col("null_key")).alias("null_key_rows"),
        F.count_if(F.col("unmatched")).alias("unmatched_rows"),
        F.count_distinct(F.when(F.col("unmatched"), F.col("id"))).alias("unmatched_flights"),
    )
