"""Keep the history of dimension names, and report flights under the names of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.operators.enrich import LAST_STOP, RAW_LAST_UPDATED
from runway.operators.history import VERSION_COLUMNS, dimension_versions, names_as_of
from runway.operators.versions import latest_polls
from runway.plans.reports import enriched_flights, fresh_lake
from runway.plans.reports_sql import LATEST, PARSED, object_of, with_curated
from runway.session import pin_zone, read_table
from runway.sources.tables import Lakehouse, append_evolve, overwrite_table, table_exists

POLLS = "dimension_polls"
HISTORY = "dimension_history"


def refresh_dimension_history(spark: SparkSession, lake: Lakehouse, polls: DataFrame) -> DataFrame:
    """Store polls that are not stored yet and bring the history table up to date; returns it.

    A late poll can split, join or shift versions, so the history is always made
    from all stored polls. It thus never depends on the order in which they
    landed, and a repeated or broken-off run ends in the same table.
    """
    pin_zone(spark)
    lake.ensure_namespaces(spark)
    stored, history = lake.table("raw", POLLS), lake.table("enriched", HISTORY)
    if table_exists(spark, stored):
        polls = polls.join(spark.table(stored).select("record_uid"), "record_uid", "left_anti").select(*polls.columns)
    append_evolve(spark, polls, stored)
    overwrite_table(spark, dimension_versions(spark.table(stored)), history)
    return spark.table(history).select(*VERSION_COLUMNS)


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every airline, aircraft type and destination with the time they were valid."""
    return refresh_dimension_history(spark, fresh_lake(spark, "dimension-history"), read_table(spark, tables_dir, "dimension_polls"))


def flight_names_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flight's newest poll with the names that were valid at its scheduled time."""
    flights = latest_polls(enriched_flights(spark, tables_dir, (RAW_LAST_UPDATED, LAST_STOP)))
    return names_as_of(flights, dimension_history(spark, tables_dir))


_TEXTS = ("iata", "icao", "publicName", "longDescription", "shortDescription", "country")
_VERSIONS = (
    "polled AS (SELECT * FROM (SELECT record_uid, endpoint, polled_at, upper(trim(code, ' ')) AS code, "
    + ", ".join(f"trim({c}, ' ') AS {c}" for c in _TEXTS) + " FROM dimension_polls) "
    "QUALIFY row_number() OVER (PARTITION BY endpoint, code, polled_at ORDER BY record_uid DESC) = 1), "
    "begun AS (SELECT * FROM polled WINDOW w AS (PARTITION BY endpoint, code ORDER BY polled_at) QUALIFY row_number() OVER w = 1 OR "
    + " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _TEXTS) + "), "
    "versions AS (SELECT endpoint, code, " + ", ".join(_TEXTS) + ", polled_at AS valid_from, "
    "lead(polled_at) OVER (PARTITION BY endpoint, code ORDER BY polled_at) AS valid_to FROM begun)"
)


def _valid(endpoint: str, code: str, value: str) -> str:
    """The value of the one version of ``code`` that was valid at the scheduled time."""
    at = "try_strptime(f.scheduleDateTime || '+00', '%Y-%m-%d %H:%M%z')"
    return (f"(SELECT max({value}) FROM versions v WHERE v.endpoint = '{endpoint}' AND v.code = {code} "
            f"AND v.valid_from <= {at} AND ({at} < v.valid_to OR v.valid_to IS NULL))")


#: DuckDB statements of what the two reports return, for the tests.
HISTORY_SQL = {
    "dimension_history": "WITH " + _VERSIONS + " SELECT * FROM versions",
    "flight_names_as_of": with_curated(PARSED) + ", " + LATEST + ", " + _VERSIONS + " SELECT id, scheduleDateTime, "
    + _valid("airlines", "CAST(f.airlineCode AS VARCHAR)", "publicName") + " AS airline_name, "
    + _valid("aircrafttypes", "upper(f.iataMain || '/' || f.iataSub)", "longDescription") + " AS aircraft_description, "
    + _valid("destinations", "upper(trim(f._last_stop, ' '))", "trim(json_extract_string(" + object_of("publicName") + ", '$.english'), ' ')") + " AS destination_english FROM latest f",
}
