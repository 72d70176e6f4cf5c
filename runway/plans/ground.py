"""Reports on ground operations, from the flight feed and a second source's departure messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.operators import ground as G
from runway.plans.reports import fresh_lake, latest_curated
from runway.plans.reports_sql import WITH_LATEST
from runway.session import pin_zone, read_table
from runway.sources.tables import overwrite_table

DEPARTURES = "departures"


def _event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_zone(spark)
    return G.event_times(read_table(spark, tables_dir, "departure_times"))


def departure_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each departure left its block, and how long it taxied; written to the curated layer."""
    found = G.departure_delays(latest_curated(spark, tables_dir), _event_times(spark, tables_dir))
    lake = fresh_lake(spark, "departure-delays")
    overwrite_table(spark, found, lake.table("curated", DEPARTURES))
    return spark.table(lake.table("curated", DEPARTURES))


def taxiway_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft taxiing out per clock hour, and the most at one instant."""
    return G.taxiway_load(_event_times(spark, tables_dir))


def aircraft_on_ground(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, departures and aircraft on the ground per clock hour."""
    return G.aircraft_on_ground(latest_curated(spark, tables_dir), _event_times(spark, tables_dir))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onward flights planned for each arrival, and those that its late landing misses."""
    return G.missed_connections(latest_curated(spark, tables_dir), _event_times(spark, tables_dir))


_EVENTS = (
    "newest AS (SELECT * FROM departure_times WHERE event IN ('off_block', 'takeoff') "
    "QUALIFY row_number() OVER (PARTITION BY flight_id, event ORDER BY sent_at DESC, message_uid DESC) = 1), "
    "times AS (SELECT flight_id, max(event_at) FILTER (event = 'off_block') AS b, max(event_at) FILTER (event = 'takeoff') AS t "
    "FROM newest GROUP BY flight_id), "
    "taxis AS (SELECT * FROM times WHERE t > b AND t <= b + INTERVAL 6 HOUR)"
)
_SCHEDULED = "try_strptime(scheduleDateTime || '+00', '%Y-%m-%d %H:%M%z')"

DEPARTURE_DELAYS_SQL = WITH_LATEST + ", " + _EVENTS + (
    ", measured AS (SELECT id, scheduleDateTime, x.b AS off_block_at, x.t AS takeoff_at, PublicFlightStates_abbrev AS codes, "
    "CAST(date_diff('minute', " + _SCHEDULED + ", date_trunc('minute', x.b)) AS INTEGER) AS delay_minutes, "
    "CAST(floor(epoch_us(y.t - y.b) / 60000000) AS INTEGER) AS taxi_minutes "
    "FROM latest LEFT JOIN times x ON id = x.flight_id LEFT JOIN taxis y ON id = y.flight_id WHERE flightDirection = 'D') "
    "SELECT id, scheduleDateTime, off_block_at, takeoff_at, delay_minutes, taxi_minutes, CASE WHEN codes LIKE '%CNX%' THEN 'Cancelled' "
    "WHEN delay_minutes >= 40 THEN 'Late' WHEN delay_minutes >= 1 THEN 'Delayed' WHEN delay_minutes <= -1 THEN 'Early' ELSE 'OnTime' END AS status "
    "FROM measured"
)

# Every instant at which an aircraft starts to taxi, and every full hour, is looked at by itself.
TAXIWAY_LOAD_SQL = "WITH " + _EVENTS + (
    ", hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', b), t - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM taxis), "
    "instants AS (SELECT h, h AS moment FROM hours UNION SELECT date_trunc('hour', b), b FROM taxis), "
    "busy AS (SELECT h, moment, count(*) AS n FROM instants JOIN taxis ON b <= moment AND moment < t GROUP BY h, moment) "
    "SELECT h AS hour_start, (SELECT count(*) FROM taxis WHERE date_trunc('hour', b) = h) AS taxi_outs, max(n) AS peak_taxiing, "
    "(SELECT avg(epoch_us(t - b)) / 60000000 FROM taxis WHERE date_trunc('hour', b) = h) AS avg_taxi_min FROM busy GROUP BY h"
)

# The balance is taken at every minute of the period, quiet ones included.
AIRCRAFT_ON_GROUND_SQL = WITH_LATEST + ", " + _EVENTS + (
    ", moves AS (SELECT date_trunc('minute', CASE flightDirection WHEN 'A' THEN try_strptime(traffic_time || '+00', '%Y-%m-%d %H:%M%z') "
    "ELSE coalesce(y.t, x.b, x.t, " + _SCHEDULED + ") END) AS m, CASE flightDirection WHEN 'A' THEN 1 ELSE -1 END AS change "
    "FROM latest LEFT JOIN times x ON id = x.flight_id LEFT JOIN taxis y ON id = y.flight_id "
    "WHERE flightDirection IN ('A', 'D') AND flight_punctuality_status <> 'Cancelled'), "
    "ends AS (SELECT date_trunc('hour', min(m)) AS a, date_trunc('hour', max(m)) + INTERVAL 59 MINUTE AS z FROM moves), "
    "every AS (SELECT unnest(generate_series(a, z, INTERVAL 1 MINUTE)) AS m FROM ends), "
    "balances AS (SELECT m, sum(coalesce(s, 0)) OVER (ORDER BY m) AS balance FROM every LEFT JOIN "
    "(SELECT m, sum(change) AS s FROM moves GROUP BY m) USING (m)), "
    "ground AS (SELECT m, balance - least(0, min(balance) OVER ()) AS n FROM balances) "
    "SELECT h AS hour_start, arrivals, departures, CAST(peak AS BIGINT) AS peak_on_ground, CAST(last AS BIGINT) AS end_on_ground FROM "
    "(SELECT date_trunc('hour', m) AS h, count(*) FILTER (change = 1) AS arrivals, count(*) FILTER (change = -1) AS departures FROM moves "
    "WHERE m IS NOT NULL GROUP BY h) JOIN (SELECT date_trunc('hour', m) AS h, max(n) AS peak, max_by(n, m) AS last FROM ground GROUP BY h) USING (h)"
)

MISSED_CONNECTIONS_SQL = WITH_LATEST + ", " + _EVENTS + (
    ", known AS (SELECT *, " + _SCHEDULED + " AS s FROM latest LEFT JOIN times ON id = flight_id WHERE flight_punctuality_status <> 'Cancelled'), "
    "outbound AS (SELECT s, coalesce(date_trunc('minute', b), s) AS leaves FROM known WHERE flightDirection = 'D' AND s IS NOT NULL), "
    "inbound AS (SELECT id, delay_minutes, s, try_strptime(actualLandingTime || '+00', '%Y-%m-%d %H:%M%z') AS landed FROM known "
    "WHERE flightDirection = 'A' AND s IS NOT NULL AND actualLandingTime IS NOT NULL) "
    "SELECT i.id, i.delay_minutes, count(o.s) AS connections, count(o.s) FILTER (o.leaves < i.landed + INTERVAL 45 MINUTE) AS missed "
    "FROM inbound i LEFT JOIN outbound o ON o.s BETWEEN i.s + INTERVAL 45 MINUTE AND i.s + INTERVAL 240 MINUTE GROUP BY i.id, i.delay_minutes"
)

#: DuckDB statements of what the reports return, for the tests.
GROUND_SQL = {
    "departure_delays": DEPARTURE_DELAYS_SQL,
    "taxiway_load": TAXIWAY_LOAD_SQL,
    "aircraft_on_ground": AIRCRAFT_ON_GROUND_SQL,
    "missed_connections": MISSED_CONNECTIONS_SQL,
}
