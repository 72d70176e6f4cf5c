"""DuckDB SQL stating what the reports return, computed from the base columns.

Each statement runs over the landed tables registered as views under their
names (``flights``, ``feed_pages``, ``airlines``, ``aircraft_types``,
``destinations``). They are written independently of the Spark code and the
tests compare the two. Timestamps are rendered with an explicit UTC
conversion, so the statements do not depend on the DuckDB session zone.
"""

from __future__ import annotations

TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?"
OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
SCHEDULE_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Known flight state codes with labels, in listing order.
STATES = [
    ("SCH", "Scheduled"), ("EXP", "Expectation Updated"), ("AIR", "Airborne"), ("ARR", "Arrival"),
    ("LND", "Landed"), ("DEP", "Departed"), ("CNX", "Cancelled"), ("BRD", "Boarding"),
    ("GCH", "Gate Changed"), ("GTD", "Guaranteed Departure"), ("FIB", "Filed But Not Active"),
    ("FIR", "Flight In Radar"),
]


def instant(c: str) -> str:
    """Timestamp text -> TIMESTAMPTZ, NULL unless valid; zone-less text is UTC."""
    return (
        "(CASE WHEN regexp_full_match(" + c + ", '" + TIMESTAMP_PATTERN + "') AND substr(" + c + ", 12, 2) < '24' "
        "THEN try_cast(" + c + " || CASE WHEN regexp_matches(" + c + ", '" + OFFSET_SUFFIX + "') THEN '' ELSE 'Z' END"
        " AS TIMESTAMPTZ) END)"
    )


def minute(c: str) -> str:
    """Timestamp text -> UTC minute text, NULL unless valid."""
    return "strftime((" + instant(c) + ") AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M')"


def json_text(c: str) -> str:
    """JSON text, or single-quoted text turned into JSON."""
    return "(CASE WHEN json_valid(" + c + ") THEN " + c + " ELSE replace(" + c + ", '''', '\"') END)"


def list_of(c: str) -> str:
    """List text (JSON or single-quoted) -> VARCHAR list, NULL unless it is an array."""
    j = json_text(c)
    return "(CASE WHEN json_valid(" + j + ") AND json_type(" + j + ") = 'ARRAY' THEN from_json(" + j + ", '[\"VARCHAR\"]') END)"


def object_of(c: str) -> str:
    """Object text (JSON or single-quoted) -> JSON object text, NULL unless it is an object."""
    j = json_text(c)
    return "(CASE WHEN json_valid(" + j + ") AND json_type(" + j + ") = 'OBJECT' THEN " + j + " END)"


def minute_ts(c: str) -> str:
    """Minute text -> naive TIMESTAMP for minute arithmetic."""
    return "try_strptime(" + c + ", '%Y-%m-%d %H:%M')"


def has(s: str, code: str) -> str:
    """True when the state list contains the code; never NULL."""
    return "coalesce(list_contains(" + s + ", '" + code + "'), false)"


def _codes(s: str, labels: bool) -> str:
    parts = ", ".join("CASE WHEN " + has(s, c) + " THEN '" + (lbl if labels else c) + "' END" for c, lbl in STATES)
    return "coalesce(concat_ws(', ', " + parts + "), '')"


DEPARTING = "(coalesce(flightDirection = 'D', false) OR " + " OR ".join(has("_s", c) for c in ("AIR", "DEP", "GTD", "BRD", "FIB", "FIR")) + ")"
ARRIVING = "(coalesce(flightDirection = 'A', false) OR " + has("_s", "ARR") + " OR " + has("_s", "LND") + ")"
PATH = "coalesce(array_to_string(_st, ' -> '), '')"

SCALAR_FIELDS = (
    "lastUpdatedAt, actualLandingTime, aircraftType, estimatedLandingTime, expectedTimeOnBelt, flightDirection, "
    "flightName, flightNumber, id, isOperationalFlight, mainFlight, prefixIATA, prefixICAO, airlineCode, "
    "scheduleDateTime, scheduleDate, scheduleTime, serviceType, terminal, schemaVersion"
)
# The map members the rules read, as text.
TABLE_MEMBERS = (
    "publicFlightState['flightStates'] AS _states_text, route['destinations'] AS _dest_text, route['eu'] AS _eu, "
    "route['visa'] AS _visa, baggageClaim['belts'] AS _belts_text"
)
TABLE_SOURCE = "src AS (SELECT " + SCALAR_FIELDS + ", " + TABLE_MEMBERS + " FROM flights)"


def parsed_from(source: str) -> str:
    """CTEs ``src`` (given) and ``parsed``: lists and objects read out of the member texts."""
    return (
        source + ", parsed AS (SELECT *, " + list_of("_states_text") + " AS _s, " + list_of("_dest_text") + " AS _st, "
        + object_of("aircraftType") + " AS _ac, lastUpdatedAt AS _raw_lua FROM src)"
    )


PARSED = parsed_from(TABLE_SOURCE)

ENRICHED = (
    "enriched AS (SELECT id, " + minute("lastUpdatedAt") + " AS lastUpdatedAt, flightName, mainFlight, flightNumber, "
    "scheduleDate, CASE WHEN regexp_full_match(scheduleTime, '" + SCHEDULE_TIME_PATTERN + "') THEN substr(scheduleTime, 1, 5) END AS scheduleTime, "
    + minute("scheduleDateTime") + " AS scheduleDateTime, flightDirection, "
    "CASE WHEN " + DEPARTING + " AND NOT " + has("_s", "CNX") + " THEN 'AMS -> ' || " + PATH
    + " WHEN " + ARRIVING + " AND NOT " + has("_s", "CNX") + " THEN " + PATH + " || ' -> AMS' ELSE 'AMS -> ' || " + PATH + " END AS destination_route, "
    + _codes("_s", False) + " AS PublicFlightStates_abbrev, " + _codes("_s", True) + " AS PublicFlightStates_exp, "
    + minute("estimatedLandingTime") + " AS estimatedLandingTime, " + minute("actualLandingTime") + " AS actualLandingTime, "
    + minute("expectedTimeOnBelt") + " AS expectedTimeOnBelt, terminal, "
    "'Belt ' || array_to_string(" + list_of("_belts_text") + ", ', ') AS baggageClaim, "
    "prefixIATA, prefixICAO, airlineCode, serviceType, json_extract_string(_ac, '$.iataMain') AS iataMain, "
    "json_extract_string(_ac, '$.iataSub') AS iataSub, isOperationalFlight, schemaVersion, "
    "CASE _eu WHEN 'S' THEN 'In EU, Schengen area' WHEN 'E' THEN 'In EU, not in Schengen area' "
    "WHEN 'N' THEN 'Non-Schengen area' WHEN 'O' THEN 'Outside EU' ELSE 'Unknown EU or Schengen status' END AS IsIn_EU, "
    "_visa = 'true' AS Visa_Required, _raw_lua, list_last(_st) AS _last_stop, " + list_of("_belts_text") + " AS _belts FROM parsed)"
)

ENRICHED_COLUMNS = (
    "id, lastUpdatedAt, flightName, mainFlight, flightNumber, scheduleDate, scheduleTime, scheduleDateTime, "
    "flightDirection, destination_route, PublicFlightStates_abbrev, PublicFlightStates_exp, estimatedLandingTime, "
    "actualLandingTime, expectedTimeOnBelt, terminal, baggageClaim, prefixIATA, prefixICAO, airlineCode, serviceType, "
    "iataMain, iataSub, isOperationalFlight, schemaVersion, IsIn_EU, Visa_Required"
)

ROW_RULES = (
    "rules AS (SELECT *, CAST(substr(traffic_time, 12, 2) AS INTEGER) AS traffic_hour, "
    "CAST(date_diff('minute', " + minute_ts("scheduleDateTime") + ", " + minute_ts("flight_event_time") + ") AS INTEGER) AS delay_minutes "
    "FROM (SELECT *, CASE WHEN flightDirection = 'A' THEN coalesce(actualLandingTime, estimatedLandingTime, scheduleDateTime) "
    "ELSE scheduleDateTime END AS traffic_time, coalesce(actualLandingTime, estimatedLandingTime, scheduleDateTime) AS flight_event_time "
    "FROM enriched))"
)

CURATED = (
    "curated AS (SELECT *, CAST(no_flights_in_airport AS DOUBLE) / max(no_flights_in_airport) OVER (PARTITION BY scheduleDate) AS congestion_index, "
    "CASE WHEN list_contains(string_split(PublicFlightStates_abbrev, ', '), 'CNX') THEN 'Cancelled' "
    "WHEN list_contains(string_split(PublicFlightStates_abbrev, ', '), 'DIV') THEN 'Diverted' "
    "WHEN delay_minutes >= 40 THEN 'Late' WHEN delay_minutes >= 1 THEN 'Delayed' WHEN delay_minutes <= -1 THEN 'Early' "
    "ELSE 'OnTime' END AS flight_punctuality_status FROM (SELECT *, "
    "count(*) OVER (PARTITION BY scheduleDate, traffic_hour) AS no_flights_in_airport, "
    "count(*) OVER (PARTITION BY scheduleDate, traffic_hour, terminal) AS no_flights_in_terminal FROM rules))"
)

CURATED_COLUMNS = ENRICHED_COLUMNS + (
    ", traffic_time, traffic_hour, no_flights_in_airport, no_flights_in_terminal, congestion_index, delay_minutes, "
    "flight_event_time, flight_punctuality_status"
)

def with_curated(parsed: str) -> str:
    """WITH clause building the enriched, row-rule and curated CTEs over the given sources."""
    return "WITH " + parsed + ", " + ENRICHED + ", " + ROW_RULES + ", " + CURATED + " "


WITH_CURATED = with_curated(PARSED)

LATEST = (
    "latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
    + instant("_raw_lua") + " IS NOT NULL DESC, " + instant("_raw_lua") + " DESC NULLS LAST, _raw_lua DESC) AS _rn "
    "FROM curated) WHERE _rn = 1)"
)
WITH_LATEST = WITH_CURATED + ", " + LATEST + " "

LABELLED = (
    "labelled AS (SELECT *, CAST(CASE WHEN flight_punctuality_status IN ('Late', 'Delayed') THEN 1 ELSE 0 END AS DOUBLE) AS is_delayed FROM curated), "
    "eligible AS (SELECT *, CASE WHEN ('0x' || substr(md5('42:' || id), 1, 8))::UBIGINT % 100 >= 80 THEN 'test' ELSE 'train' END AS split "
    "FROM labelled WHERE delay_minutes IS NOT NULL AND flight_punctuality_status NOT IN ('Cancelled', 'Diverted')), "
    "baseline AS (SELECT is_delayed, CASE WHEN flightDirection = 'A' THEN congestion_index ELSE 0.0 END AS score FROM eligible WHERE split = 'test'), "
    "predicted AS (SELECT is_delayed, score, CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM baseline), "
    "counts AS (SELECT count(*) FILTER (WHERE is_delayed = 1.0 AND prediction = 1.0) AS true_positive, "
    "count(*) FILTER (WHERE is_delayed = 0.0 AND prediction = 0.0) AS true_negative, "
    "count(*) FILTER (WHERE is_delayed = 0.0 AND prediction = 1.0) AS false_positive, "
    "count(*) FILTER (WHERE is_delayed = 1.0 AND prediction = 0.0) AS false_negative FROM predicted), "
    # Exact ROC area by ranks: for each positive, negatives below plus half the tied ones.
    "by_score AS (SELECT score, count(*) FILTER (WHERE is_delayed = 1.0) AS pos, count(*) FILTER (WHERE is_delayed = 0.0) AS neg "
    "FROM predicted GROUP BY score), "
    "ranked AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM by_score), "
    "auc AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN CAST(sum(pos * (neg_below + 0.5 * neg)) AS DOUBLE) / (sum(pos) * sum(neg)) END AS ML_auc FROM ranked)"
)
WITH_LABELLED = WITH_CURATED + ", " + LABELLED + " "

FLIGHTS_ENRICHED_SQL = "WITH " + PARSED + ", " + ENRICHED + " SELECT " + ENRICHED_COLUMNS + " FROM enriched"
FLIGHTS_CURATED_SQL = WITH_CURATED + "SELECT " + CURATED_COLUMNS + " FROM curated"

PUNCTUALITY_SUMMARY_SQL = WITH_CURATED + (
    "SELECT flight_punctuality_status, count(*) AS flight_count, avg(delay_minutes) AS avg_delay_min "
    "FROM curated GROUP BY flight_punctuality_status"
)

WEEKDAY_PUNCTUALITY_SQL = WITH_CURATED + (
    "SELECT weekday, flights, late, delayed, early, on_time, cancelled, diverted, "
    "CAST(late + delayed AS DOUBLE) / flights AS share_late_or_delayed, CAST(delayed AS DOUBLE) / flights AS share_delayed, "
    "CAST(early AS DOUBLE) / flights AS share_early FROM (SELECT CAST(isodow(CASE WHEN regexp_full_match(scheduleDate, '\\d{4}-\\d{2}-\\d{2}') "
    "THEN try_strptime(scheduleDate, '%Y-%m-%d') END) AS INTEGER) AS weekday, count(*) AS flights, "
    "count(*) FILTER (WHERE flight_punctuality_status = 'Late') AS late, count(*) FILTER (WHERE flight_punctuality_status = 'Delayed') AS delayed, "
    "count(*) FILTER (WHERE flight_punctuality_status = 'Early') AS early, count(*) FILTER (WHERE flight_punctuality_status = 'OnTime') AS on_time, "
    "count(*) FILTER (WHERE flight_punctuality_status = 'Cancelled') AS cancelled, count(*) FILTER (WHERE flight_punctuality_status = 'Diverted') AS diverted "
    "FROM curated GROUP BY 1)"
)


def _curated_projection(cols: str) -> str:
    return WITH_CURATED + "SELECT " + cols + " FROM curated"


TRAFFIC_TIME_SQL = _curated_projection("id, lastUpdatedAt, traffic_time")
TRAFFIC_HOUR_SQL = _curated_projection("id, lastUpdatedAt, traffic_hour")
FLIGHT_EVENT_TIME_SQL = _curated_projection("id, lastUpdatedAt, flight_event_time")
DELAY_MINUTES_SQL = _curated_projection("id, lastUpdatedAt, delay_minutes")
PUNCTUALITY_STATUS_SQL = _curated_projection("id, lastUpdatedAt, flight_punctuality_status")
AIRPORT_HOUR_COUNT_SQL = _curated_projection("id, scheduleDate, traffic_hour, no_flights_in_airport")
TERMINAL_HOUR_COUNT_SQL = _curated_projection("id, scheduleDate, traffic_hour, terminal, no_flights_in_terminal")
CONGESTION_INDEX_SQL = _curated_projection("id, scheduleDate, traffic_hour, congestion_index")
DELAY_LABEL_SQL = WITH_LABELLED + "SELECT id, lastUpdatedAt, flight_punctuality_status, is_delayed FROM labelled"
TRAINING_FILTER_SQL = WITH_LABELLED + "SELECT id, lastUpdatedAt, delay_minutes, flight_punctuality_status, is_delayed FROM eligible"
HOLDOUT_HASH_SPLIT_SQL = WITH_LABELLED + "SELECT id, lastUpdatedAt, split FROM eligible"
CONFUSION_COUNTS_SQL = WITH_LABELLED + "SELECT * FROM counts"
HOLDOUT_ACCURACY_SQL = WITH_LABELLED + (
    "SELECT CASE WHEN true_positive + true_negative + false_positive + false_negative > 0 THEN "
    "CAST(true_positive + true_negative AS DOUBLE) / (true_positive + true_negative + false_positive + false_negative) END "
    "AS model_accuracy FROM counts"
)
ROC_AUC_SQL = WITH_LABELLED + "SELECT ML_auc FROM auc"
METRICS_ROW_SQL = WITH_LABELLED + (
    "SELECT CASE WHEN true_positive + true_negative + false_positive + false_negative > 0 THEN "
    "CAST(true_positive + true_negative AS DOUBLE) / (true_positive + true_negative + false_positive + false_negative) END "
    "AS model_accuracy, ML_auc, true_positive, true_negative, false_positive, false_negative FROM counts, auc"
)

HOURLY_CONGESTION_PROFILE_SQL = WITH_CURATED + (
    "SELECT scheduleDate, traffic_hour, terminal, count(*) AS terminal_polls, any_value(no_flights_in_airport) AS airport_polls, "
    "any_value(congestion_index) AS congestion_index FROM curated GROUP BY scheduleDate, traffic_hour, terminal"
)


def _raw_projection(cols: str) -> str:
    return "WITH " + PARSED + ", " + ENRICHED + " SELECT " + cols + " FROM enriched e"


RAW_ID = "_raw_lua AS lastUpdatedAt"
STATE_CODES_SQL = _raw_projection("id, " + RAW_ID + ", PublicFlightStates_abbrev")
STATE_LABELS_SQL = _raw_projection("id, " + RAW_ID + ", PublicFlightStates_exp")
BAGGAGE_BELT_SQL = _raw_projection("id, " + RAW_ID + ", baggageClaim")
EU_STATUS_SQL = _raw_projection("id, " + RAW_ID + ", IsIn_EU")
VISA_REQUIRED_SQL = _raw_projection("id, " + RAW_ID + ", Visa_Required")
DIRECTED_ROUTE_SQL = _raw_projection("id, " + RAW_ID + ", destination_route")
SCHEDULE_TIME_SQL = _raw_projection("id, " + RAW_ID + ", scheduleTime")
AIRCRAFT_TYPE_FLATTEN_SQL = _raw_projection("id, " + RAW_ID + ", iataMain, iataSub")

ROUTE_PATH_SQL = "WITH " + PARSED + " SELECT id, lastUpdatedAt, " + PATH + " AS route_path FROM parsed"
IS_DEPARTING_SQL = "WITH " + PARSED + " SELECT id, lastUpdatedAt, " + DEPARTING + " AS is_departing FROM parsed"
IS_ARRIVING_SQL = "WITH " + PARSED + " SELECT id, lastUpdatedAt, " + ARRIVING + " AS is_arriving FROM parsed"

FLIGHT_TIMESTAMPS_SQL = (
    "SELECT id, lastUpdatedAt AS raw_lastUpdatedAt, " + minute("lastUpdatedAt") + " AS lastUpdatedAt, "
    + minute("actualLandingTime") + " AS actualLandingTime, " + minute("estimatedLandingTime") + " AS estimatedLandingTime, "
    + minute("expectedTimeOnBelt") + " AS expectedTimeOnBelt, " + minute("scheduleDateTime") + " AS scheduleDateTime FROM flights"
)

_NAME = object_of("publicName")
DESTINATION_NAMES_SQL = (
    "SELECT iata, publicName, trim(json_extract_string(" + _NAME + ", '$.dutch'), ' ') AS publicName_dutch, "
    "trim(json_extract_string(" + _NAME + ", '$.english'), ' ') AS publicName_english FROM destinations"
)
COUNTRY_CLEAN = (
    "CASE trim(country, ' ') WHEN 'French Polynes' THEN 'French Polynesia' WHEN 'Surinam' THEN 'Suriname' "
    "WHEN 'United Arab Emirates (the)United Arab Emirates (the)' THEN 'United Arab Emirates' ELSE trim(country, ' ') END"
)
COUNTRY_NORMALIZE_SQL = "SELECT country, " + COUNTRY_CLEAN + " AS country_clean FROM destinations"
IATA_NORMALIZE_SQL = "SELECT iata, upper(trim(iata, ' ')) AS iata_clean FROM destinations"
DESTINATIONS_ENRICHED_SQL = (
    "SELECT " + COUNTRY_CLEAN + " AS country, upper(trim(iata, ' ')) AS iata, "
    "trim(json_extract_string(" + _NAME + ", '$.dutch'), ' ') AS publicName_dutch, "
    "trim(json_extract_string(" + _NAME + ", '$.english'), ' ') AS publicName_english FROM destinations"
)

POLL_DEDUP_SQL = "SELECT id, lastUpdatedAt, count(*) AS copies FROM flights GROUP BY id, lastUpdatedAt"

LATEST_FLIGHT_STATE_SQL = "WITH " + PARSED + ", " + ENRICHED + ", v AS (SELECT id, _raw_lua, flightDirection, PublicFlightStates_abbrev, " + (
    "count(*) OVER (PARTITION BY id) AS polls, count(DISTINCT _raw_lua) OVER (PARTITION BY id) AS versions, "
    "row_number() OVER (PARTITION BY id ORDER BY " + instant("_raw_lua") + " IS NOT NULL DESC, " + instant("_raw_lua")
    + " DESC NULLS LAST, _raw_lua DESC) AS rn FROM enriched) "
    "SELECT id, _raw_lua AS lastUpdatedAt, flightDirection, PublicFlightStates_abbrev, polls, versions FROM v WHERE rn = 1"
)

LATE_CORRECTIONS_SQL = (
    "SELECT id, lastUpdatedAt, scheduleDate, CAST(floor((epoch_us(u) - epoch_us(s)) / 3600000000) AS BIGINT) AS hours_late "
    "FROM (SELECT DISTINCT id, lastUpdatedAt, scheduleDate, " + instant("lastUpdatedAt") + " AS u, "
    + instant("scheduleDateTime") + " AS s FROM flights) WHERE epoch_us(u) - epoch_us(s) > 86400000000"
)

DIMENSION_CONFLICTS_SQL = (
    "WITH a AS (SELECT 'airlines' AS dimension, CAST(nvls AS VARCHAR) AS key, iata, icao, nvls, publicName FROM airlines WHERE nvls IS NOT NULL), "
    "t AS (SELECT 'aircraft_types' AS dimension, iataMain || '/' || iataSub AS key, * FROM aircraft_types WHERE iataMain IS NOT NULL AND iataSub IS NOT NULL), "
    "d AS (SELECT 'destinations' AS dimension, upper(trim(iata, ' ')) AS key, * FROM destinations WHERE iata IS NOT NULL), "
    "ga AS (SELECT dimension, key, count(*) AS n FROM a GROUP BY ALL), "
    "gt AS (SELECT dimension, key, iataMain, iataSub, longDescription, shortDescription, count(*) AS n FROM t GROUP BY ALL), "
    "gd AS (SELECT dimension, key, country, iata, publicName, count(*) AS n FROM d GROUP BY ALL), "
    "ga2 AS (SELECT dimension, key, iata, icao, nvls, publicName, count(*) AS n FROM a GROUP BY ALL), "
    "u AS (SELECT dimension, key, n FROM ga2 UNION ALL SELECT dimension, key, n FROM gt UNION ALL SELECT dimension, key, n FROM gd) "
    "SELECT dimension, key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows FROM u GROUP BY dimension, key HAVING count(*) > 1"
)

DUPLICATE_PAGES_SQL = (
    "SELECT min(page_uid) AS first_page_uid, endpoint, page, count(*) AS copies, min(fetched_at) AS first_fetched_at, "
    "max(fetched_at) AS last_fetched_at FROM feed_pages GROUP BY endpoint, page, http_status, body HAVING count(*) > 1"
)

DAILY_OPERATIONS_SUMMARY_SQL = WITH_LATEST + (
    "SELECT scheduleDate, count(*) AS flights, count(*) FILTER (WHERE flightDirection = 'A') AS arrivals, "
    "count(*) FILTER (WHERE flightDirection = 'D') AS departures, count(*) FILTER (WHERE flight_punctuality_status = 'Cancelled') AS cancelled, "
    "count(*) FILTER (WHERE flight_punctuality_status IN ('Late', 'Delayed')) AS late_or_delayed, "
    "avg(delay_minutes) FILTER (WHERE flightDirection = 'A') AS avg_delay_min FROM latest GROUP BY scheduleDate"
)

HOURLY_DELAY_PROFILE_SQL = WITH_LATEST + (
    "SELECT traffic_hour, count(*) AS flights, count(*) FILTER (WHERE flight_punctuality_status IN ('Late', 'Delayed')) AS late_or_delayed, "
    "CAST(count(*) FILTER (WHERE flight_punctuality_status IN ('Late', 'Delayed')) AS DOUBLE) / count(*) AS share_late_or_delayed, "
    "avg(delay_minutes) AS avg_delay_min FROM latest WHERE flightDirection = 'A' GROUP BY traffic_hour"
)

AIRLINE_PUNCTUALITY_SQL = WITH_LATEST + (
    ", names AS (SELECT nvls, min(publicName) AS airline_name FROM airlines WHERE nvls IS NOT NULL GROUP BY nvls) "
    "SELECT l.airlineCode, n.airline_name, count(*) AS flights, "
    "count(*) FILTER (WHERE flight_punctuality_status IN ('Late', 'Delayed')) AS late_or_delayed, "
    "count(*) FILTER (WHERE flight_punctuality_status = 'Cancelled') AS cancelled, "
    "CAST(count(*) FILTER (WHERE flight_punctuality_status IN ('Late', 'Delayed')) AS DOUBLE) / count(*) AS share_late_or_delayed, "
    "avg(delay_minutes) AS avg_delay_min FROM latest l LEFT JOIN names n ON l.airlineCode = n.nvls GROUP BY l.airlineCode, n.airline_name"
)

DEST_ATTRS = (
    "dest AS (SELECT upper(trim(iata, ' ')) AS code, min(" + COUNTRY_CLEAN + ") AS destination_country, "
    "min(trim(json_extract_string(" + _NAME + ", '$.english'), ' ')) AS destination_english FROM destinations "
    "WHERE iata IS NOT NULL GROUP BY 1)"
)

DESTINATION_PUNCTUALITY_SQL = WITH_LATEST + (
    ", " + DEST_ATTRS + " SELECT l._last_stop AS stop, d.destination_country AS country, count(*) AS flights, "
    "count(*) FILTER (WHERE flight_punctuality_status IN ('Late', 'Delayed')) AS late_or_delayed, "
    "CAST(count(*) FILTER (WHERE flight_punctuality_status IN ('Late', 'Delayed')) AS DOUBLE) / count(*) AS share_late_or_delayed, "
    "avg(delay_minutes) AS avg_delay_min FROM latest l LEFT JOIN dest d ON l._last_stop = d.code GROUP BY l._last_stop, d.destination_country"
)

FLIGHT_STAR_JOIN_SQL = WITH_CURATED + (
    ", names AS (SELECT nvls, min(publicName) AS airline_name FROM airlines WHERE nvls IS NOT NULL GROUP BY nvls), "
    "types AS (SELECT iataMain, iataSub, min(longDescription) AS aircraft_description FROM aircraft_types "
    "WHERE iataMain IS NOT NULL AND iataSub IS NOT NULL GROUP BY 1, 2), " + DEST_ATTRS + " "
    "SELECT c.id, c.lastUpdatedAt, n.airline_name, t.aircraft_description, d.destination_country, d.destination_english "
    "FROM curated c LEFT JOIN names n ON c.airlineCode = n.nvls LEFT JOIN types t ON c.iataMain = t.iataMain AND c.iataSub = t.iataSub "
    "LEFT JOIN dest d ON c._last_stop = d.code"
)

UNMATCHED_REFERENCES_SQL = WITH_CURATED + (
    ", r AS (SELECT c.id, 'airline' AS reference, c.airlineCode IS NULL AS null_key, "
    "c.airlineCode IS NOT NULL AND c.airlineCode NOT IN (SELECT nvls FROM airlines WHERE nvls IS NOT NULL) AS unmatched FROM curated c "
    "UNION ALL SELECT c.id, 'aircraft_type', c.iataMain IS NULL OR c.iataSub IS NULL, "
    "c.iataMain IS NOT NULL AND c.iataSub IS NOT NULL AND NOT EXISTS (SELECT 1 FROM aircraft_types t WHERE t.iataMain = c.iataMain AND t.iataSub = c.iataSub) FROM curated c "
    "UNION ALL SELECT c.id, 'destination', c._last_stop IS NULL, "
    "c._last_stop IS NOT NULL AND NOT EXISTS (SELECT 1 FROM destinations d WHERE upper(trim(d.iata, ' ')) = c._last_stop) FROM curated c) "
    "SELECT reference, count(*) FILTER (WHERE null_key) AS null_key_rows, count(*) FILTER (WHERE unmatched) AS unmatched_rows, "
    "count(DISTINCT id) FILTER (WHERE unmatched) AS unmatched_flights FROM r GROUP BY reference"
)

STATE_TRANSITIONS_SQL = "WITH " + PARSED + ", " + ENRICHED + ", v AS (SELECT DISTINCT id, _raw_lua, PublicFlightStates_abbrev AS codes, " + (
    instant("_raw_lua") + " AS t FROM enriched), p AS (SELECT lag(codes) OVER (PARTITION BY id ORDER BY t, _raw_lua) AS from_states, "
    "codes AS to_states FROM v WHERE t IS NOT NULL) SELECT from_states, to_states, count(*) AS transitions FROM p "
    "WHERE from_states IS NOT NULL AND from_states <> to_states GROUP BY ALL"
)

ESTIMATE_ACCURACY_SQL = "WITH " + PARSED + ", " + ENRICHED + ", v AS (SELECT DISTINCT id, _raw_lua, actualLandingTime, estimatedLandingTime FROM enriched), " + (
    "f AS (SELECT *, first(actualLandingTime) OVER (PARTITION BY id ORDER BY " + instant("_raw_lua") + " IS NOT NULL DESC, "
    + instant("_raw_lua") + " DESC NULLS LAST, _raw_lua DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fin, "
    + instant("_raw_lua") + " AS u FROM v), "
    "e AS (SELECT CAST(floor((epoch_us(" + minute_ts("fin") + "::TIMESTAMPTZ) - epoch_us(u)) / 3600000000) AS INTEGER) AS hours_before, "
    "CAST(abs(date_diff('minute', " + minute_ts("estimatedLandingTime") + ", " + minute_ts("fin") + ")) AS INTEGER) AS err FROM f "
    "WHERE fin IS NOT NULL AND estimatedLandingTime IS NOT NULL AND u IS NOT NULL AND u < " + minute_ts("fin") + "::TIMESTAMPTZ) "
    "SELECT hours_before, count(*) AS polls, avg(err) AS mean_abs_error_min, max(err) AS max_abs_error_min FROM e GROUP BY hours_before"
)

PAGE_QUARANTINE_SQL = (
    "WITH k AS (SELECT *, CASE endpoint WHEN 'flights' THEN 'flights' WHEN 'aircrafttypes' THEN 'aircraftTypes' "
    "WHEN 'airlines' THEN 'airlines' WHEN 'destinations' THEN 'destinations' END AS key, "
    "json_valid(body) AND json_type(body) = 'OBJECT' AS is_obj FROM feed_pages), "
    "r AS (SELECT page_uid, endpoint, http_status, CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error' "
    "WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'no_body' WHEN NOT coalesce(is_obj, false) THEN 'bad_json' "
    "WHEN key IS NULL OR coalesce(json_type(body, '$.\"' || key || '\"'), '') <> 'ARRAY' THEN 'missing_key' "
    "WHEN json_array_length(body, '$.\"' || key || '\"') = 0 THEN 'empty' END AS reason FROM k) "
    "SELECT page_uid, endpoint, http_status, reason FROM r WHERE reason IS NOT NULL"
)

RAW_INGESTION_SQL = (
    "WITH k AS (SELECT *, CASE endpoint WHEN 'flights' THEN 'flights' WHEN 'aircrafttypes' THEN 'aircraftTypes' "
    "WHEN 'airlines' THEN 'airlines' WHEN 'destinations' THEN 'destinations' END AS key FROM feed_pages), "
    "n AS (SELECT endpoint, CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND key IS NOT NULL "
    "AND json_type(body, '$.\"' || key || '\"') = 'ARRAY' THEN json_array_length(body, '$.\"' || key || '\"') ELSE 0 END AS records FROM k) "
    "SELECT endpoint, count(*) AS pages, count(*) FILTER (WHERE records > 0) AS pages_with_records, CAST(sum(records) AS BIGINT) AS records "
    "FROM n GROUP BY endpoint"
)

TERMINAL_PUNCTUALITY_SQL = WITH_LATEST + (
    "SELECT terminal, count(*) AS flights, count(*) FILTER (WHERE flight_punctuality_status IN ('Late', 'Delayed')) AS late_or_delayed, "
    "count(*) FILTER (WHERE flight_punctuality_status = 'Cancelled') AS cancelled, "
    "CAST(count(*) FILTER (WHERE flight_punctuality_status IN ('Late', 'Delayed')) AS DOUBLE) / count(*) AS share_late_or_delayed, "
    "avg(delay_minutes) AS avg_delay_min FROM latest GROUP BY terminal"
)

DELAY_BY_CONGESTION_SQL = WITH_CURATED + (
    "SELECT least(floor(congestion_index * 10), 9) / 10.0 AS congestion_band, count(*) AS polls, "
    "count(*) FILTER (WHERE flight_punctuality_status IN ('Late', 'Delayed')) AS late_or_delayed, "
    "CAST(count(*) FILTER (WHERE flight_punctuality_status IN ('Late', 'Delayed')) AS DOUBLE) / count(*) AS share_late_or_delayed, "
    "avg(delay_minutes) AS avg_delay_min FROM curated WHERE flightDirection = 'A' AND delay_minutes IS NOT NULL "
    "AND flight_punctuality_status NOT IN ('Cancelled', 'Diverted') GROUP BY 1"
)

ENVELOPE_KEY = (
    "CASE endpoint WHEN 'flights' THEN 'flights' WHEN 'aircrafttypes' THEN 'aircraftTypes' "
    "WHEN 'airlines' THEN 'airlines' WHEN 'destinations' THEN 'destinations' END"
)


def records(endpoint: str, key: str) -> str:
    """CTE ``rec``: one row per record of usable pages of ``endpoint`` (page_uid, position, rec JSON)."""
    usable = (
        "http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' "
        "AND json_type(body, '$.\"" + key + "\"') = 'ARRAY'"
    )
    return (
        "rec AS (SELECT page_uid, CAST(unnest(range(CAST(json_array_length(body, '$.\"" + key + "\"') AS BIGINT))) AS INTEGER) AS position, "
        "unnest(json_extract(body, '$.\"" + key + "\"[*]')) AS rec FROM feed_pages WHERE endpoint = '" + endpoint + "' AND " + usable + ")"
    )


def text_field(name: str) -> str:
    """A record member bound as text: the string when the JSON value is a string, else NULL."""
    return "CASE WHEN json_type(rec, '$.\"" + name + "\"') = 'VARCHAR' THEN json_extract_string(rec, '$.\"" + name + "\"') END AS " + name


def int_field(name: str) -> str:
    """A record member bound as an int: the number when the JSON value is an integer in range, else NULL."""
    return ("CASE WHEN json_type(rec, '$.\"" + name + "\"') IN ('UBIGINT', 'BIGINT') THEN "
            "TRY_CAST(json_extract(rec, '$.\"" + name + "\"') AS INTEGER) END AS " + name)


INGEST_AIRLINES_SQL = (
    "WITH " + records("airlines", "airlines") + " SELECT page_uid, position, " + text_field("iata") + ", "
    + text_field("icao") + ", " + int_field("nvls") + ", " + text_field("publicName") + " FROM rec"
)
INGEST_AIRCRAFT_TYPES_SQL = (
    "WITH " + records("aircrafttypes", "aircraftTypes") + " SELECT page_uid, position, " + text_field("iataMain") + ", "
    + text_field("iataSub") + ", " + text_field("longDescription") + ", " + text_field("shortDescription") + " FROM rec"
)

INGEST_DESTINATIONS_SQL = (
    "WITH " + records("destinations", "destinations") + " SELECT page_uid, position, " + text_field("country") + ", "
    + text_field("iata") + ", CASE WHEN json_type(rec, '$.publicName') = 'OBJECT' THEN "
    "CAST(json(json_extract(rec, '$.publicName')) AS VARCHAR) END AS publicName FROM rec"
)

APPEND_EVOLVE_SQL = (
    "WITH " + records("flights", "flights") + " SELECT id, lastUpdatedAt, CAST(NULL AS VARCHAR) AS gate FROM flights "
    "UNION ALL SELECT " + text_field("id") + ", " + text_field("lastUpdatedAt") + ", " + text_field("gate") + " FROM rec"
)

PROMOTE_DIMENSIONS_SQL = "SELECT iata, icao, nvls, publicName FROM airlines"

RAW_TO_ENRICHED_SQL = (
    "SELECT 'flights_enriched' AS \"table\", count(*) AS rows FROM flights "
    "UNION ALL SELECT 'destinations_enriched', count(*) FROM destinations "
    "UNION ALL SELECT 'aircraftType_enriched', count(*) FROM aircraft_types "
    "UNION ALL SELECT 'airlines_enriched', count(*) FROM airlines"
)
ENRICHED_TO_CURATED_SQL = (
    "SELECT 'flights_curated' AS \"table\", count(*) AS rows FROM flights "
    "UNION ALL SELECT 'aircraftType_curated', count(*) FROM aircraft_types "
    "UNION ALL SELECT 'airlines_curated', count(*) FROM airlines "
    "UNION ALL SELECT 'destinations_curated', count(*) FROM destinations"
)

CATEGORY_INDEX_SQL = WITH_LABELLED + (
    ", t AS (SELECT * FROM eligible WHERE split = 'train'), v AS ("
    "SELECT 'airlineCode' AS \"column\", CAST(airlineCode AS VARCHAR) AS value, count(*) AS n FROM t WHERE airlineCode IS NOT NULL GROUP BY 1, 2 "
    "UNION ALL SELECT 'flightDirection', flightDirection, count(*) FROM t WHERE flightDirection IS NOT NULL GROUP BY 1, 2 "
    "UNION ALL SELECT 'terminal', CAST(terminal AS VARCHAR), count(*) FROM t WHERE terminal IS NOT NULL GROUP BY 1, 2 "
    "UNION ALL SELECT 'serviceType', serviceType, count(*) FROM t WHERE serviceType IS NOT NULL GROUP BY 1, 2) "
    "SELECT \"column\", value, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY n DESC, value ASC) - 1 AS DOUBLE) AS idx FROM v"
)

_HISTORY_ORDER = instant("lastUpdatedAt") + " IS NOT NULL DESC, " + instant("lastUpdatedAt") + " DESC NULLS LAST, lastUpdatedAt DESC"
LATEST_STATE_UPSERT_SQL = (
    "WITH " + records("flights", "flights") + ", "
    "h AS (SELECT id, lastUpdatedAt FROM (SELECT id, lastUpdatedAt, row_number() OVER (PARTITION BY id ORDER BY " + _HISTORY_ORDER + ") AS rn FROM flights) WHERE rn = 1), "
    "b0 AS (SELECT " + text_field("id") + ", " + text_field("lastUpdatedAt") + " FROM rec), "
    "b AS (SELECT id, lastUpdatedAt FROM (SELECT id, lastUpdatedAt, row_number() OVER (PARTITION BY id ORDER BY " + _HISTORY_ORDER + ") AS rn FROM b0 WHERE id IS NOT NULL) WHERE rn = 1), "
    "j AS (SELECT coalesce(h.id, b.id) AS id, h.lastUpdatedAt AS hl, b.lastUpdatedAt AS bl, h.id IS NULL AS only_b, "
    + instant("h.lastUpdatedAt") + " AS hi, " + instant("b.lastUpdatedAt") + " AS bi, b.id IS NOT NULL AS has_b FROM h FULL OUTER JOIN b ON h.id = b.id), "
    "d AS (SELECT id, only_b OR (has_b AND ((bi IS NOT NULL AND hi IS NULL) OR (bi IS NOT NULL AND bi > hi))) AS take_b, hl, bl FROM j) "
    "SELECT id, CASE WHEN take_b THEN bl ELSE hl END AS lastUpdatedAt, CASE WHEN take_b THEN 'pages' ELSE 'history' END AS source FROM d"
)

RAW_FLIGHT_FIELDS = [
    "lastUpdatedAt", "actualLandingTime", "aircraftType", "baggageClaim", "estimatedLandingTime", "expectedTimeOnBelt",
    "flightDirection", "flightName", "flightNumber", "id", "isOperationalFlight", "mainFlight", "prefixIATA",
    "prefixICAO", "airlineCode", "publicFlightState", "route", "scheduleDateTime", "scheduleDate", "scheduleTime",
    "serviceType", "terminal", "schemaVersion",
]


def _unreadable_list(map_col: str, key: str) -> str:
    member = map_col + "['" + key + "']"
    return member + " IS NOT NULL AND " + list_of(member) + " IS NULL"


UNPARSEABLE = {
    **{c: instant(c) + " IS NULL" for c in
       ("lastUpdatedAt", "actualLandingTime", "estimatedLandingTime", "expectedTimeOnBelt", "scheduleDateTime")},
    "scheduleDate": "NOT regexp_full_match(scheduleDate, '\\d{4}-\\d{2}-\\d{2}') OR try_strptime(scheduleDate, '%Y-%m-%d') IS NULL",
    "scheduleTime": "NOT regexp_full_match(scheduleTime, '" + SCHEDULE_TIME_PATTERN + "')",
    "aircraftType": "json_extract_string(" + object_of("aircraftType") + ", '$.iataMain') IS NULL AND json_extract_string("
                    + object_of("aircraftType") + ", '$.iataSub') IS NULL",
    "baggageClaim": _unreadable_list("baggageClaim", "belts"),
    "publicFlightState": _unreadable_list("publicFlightState", "flightStates"),
    "route": _unreadable_list("route", "destinations"),
}

QUALITY_PROFILE_SQL = "WITH a AS (SELECT count(*) AS n, " + ", ".join(
    "count(*) FILTER (WHERE " + c + " IS NULL) AS \"n_" + c + "\", "
    + ("count(*) FILTER (WHERE " + c + " IS NOT NULL AND (" + UNPARSEABLE[c] + "))" if c in UNPARSEABLE else "CAST(0 AS BIGINT)")
    + " AS \"u_" + c + "\"" for c in RAW_FLIGHT_FIELDS
) + " FROM flights) " + " UNION ALL ".join(
    "SELECT '" + c + "' AS \"column\", n AS rows, \"n_" + c + "\" AS nulls, \"u_" + c + "\" AS unparseable FROM a"
    for c in RAW_FLIGHT_FIELDS
)

def _member_text(obj: str, key: str) -> str:
    """Text of one member of a record's object field, as the string map holds it."""
    path = "'$.\"" + obj + "\".\"" + key + "\"'"
    return (
        "CASE WHEN json_type(rec, '$.\"" + obj + "\"') = 'OBJECT' THEN CASE json_type(rec, " + path + ") "
        "WHEN 'VARCHAR' THEN json_extract_string(rec, " + path + ") WHEN 'NULL' THEN NULL "
        "ELSE CAST(json_extract(rec, " + path + ") AS VARCHAR) END END"
    )


def _bool_field(name: str) -> str:
    return ("CASE WHEN json_type(rec, '$.\"" + name + "\"') = 'BOOLEAN' THEN "
            "CAST(json_extract(rec, '$.\"" + name + "\"') AS BOOLEAN) END AS " + name)


def _object_text_field(name: str) -> str:
    return ("CASE WHEN json_type(rec, '$.\"" + name + "\"') = 'OBJECT' THEN "
            "CAST(json_extract(rec, '$.\"" + name + "\"') AS VARCHAR) END AS " + name)


_INT_FIELDS = ("flightNumber", "airlineCode", "terminal")
RECORD_SCALARS = ", ".join(
    int_field(c) if c in _INT_FIELDS else _bool_field(c) if c == "isOperationalFlight"
    else _object_text_field(c) if c == "aircraftType" else text_field(c)
    for c in [f.strip() for f in SCALAR_FIELDS.split(",")]
)
RECORD_MEMBERS = (
    _member_text("publicFlightState", "flightStates") + " AS _states_text, " + _member_text("route", "destinations")
    + " AS _dest_text, " + _member_text("route", "eu") + " AS _eu, " + _member_text("route", "visa") + " AS _visa, "
    + _member_text("baggageClaim", "belts") + " AS _belts_text"
)
RECORD_SOURCE = records("flights", "flights") + ", src AS (SELECT " + RECORD_SCALARS + ", " + RECORD_MEMBERS + " FROM rec)"
BOTH_SOURCES = (
    records("flights", "flights") + ", src AS (SELECT " + SCALAR_FIELDS + ", " + TABLE_MEMBERS + " FROM flights "
    "UNION ALL SELECT " + RECORD_SCALARS + ", " + RECORD_MEMBERS + " FROM rec)"
)

STREAMING_ENRICHMENT_SQL = "WITH " + parsed_from(RECORD_SOURCE) + ", " + ENRICHED + " SELECT " + ENRICHED_COLUMNS + " FROM enriched"
INCREMENTAL_REFRESH_SQL = with_curated(parsed_from(BOTH_SOURCES)) + "SELECT " + CURATED_COLUMNS + " FROM curated"

BELT_HOURLY_LOAD_SQL = WITH_LATEST + (
    "SELECT scheduleDate, traffic_hour, belt, count(*) AS flights FROM (SELECT scheduleDate, traffic_hour, "
    "unnest(list_distinct(_belts)) AS belt FROM latest WHERE flightDirection = 'A') WHERE belt IS NOT NULL "
    "GROUP BY scheduleDate, traffic_hour, belt"
)

# Query name -> SQL text.
REPORT_SQL: dict[str, str] = {
    "flights_enriched": FLIGHTS_ENRICHED_SQL,
    "flights_curated": FLIGHTS_CURATED_SQL,
    "punctuality_summary": PUNCTUALITY_SUMMARY_SQL,
    "weekday_punctuality": WEEKDAY_PUNCTUALITY_SQL,
    "traffic_time": TRAFFIC_TIME_SQL,
    "traffic_hour": TRAFFIC_HOUR_SQL,
    "flight_event_time": FLIGHT_EVENT_TIME_SQL,
    "delay_minutes": DELAY_MINUTES_SQL,
    "punctuality_status": PUNCTUALITY_STATUS_SQL,
    "airport_hour_count": AIRPORT_HOUR_COUNT_SQL,
    "terminal_hour_count": TERMINAL_HOUR_COUNT_SQL,
    "congestion_index": CONGESTION_INDEX_SQL,
    "delay_label": DELAY_LABEL_SQL,
    "training_filter": TRAINING_FILTER_SQL,
    "holdout_hash_split": HOLDOUT_HASH_SPLIT_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "holdout_accuracy": HOLDOUT_ACCURACY_SQL,
    "roc_auc": ROC_AUC_SQL,
    "metrics_row": METRICS_ROW_SQL,
    "hourly_congestion_profile": HOURLY_CONGESTION_PROFILE_SQL,
    "state_codes": STATE_CODES_SQL,
    "state_labels": STATE_LABELS_SQL,
    "baggage_belt": BAGGAGE_BELT_SQL,
    "eu_status": EU_STATUS_SQL,
    "visa_required": VISA_REQUIRED_SQL,
    "directed_route": DIRECTED_ROUTE_SQL,
    "schedule_time": SCHEDULE_TIME_SQL,
    "aircraft_type_flatten": AIRCRAFT_TYPE_FLATTEN_SQL,
    "route_path": ROUTE_PATH_SQL,
    "is_departing": IS_DEPARTING_SQL,
    "is_arriving": IS_ARRIVING_SQL,
    "flight_timestamps": FLIGHT_TIMESTAMPS_SQL,
    "destination_names": DESTINATION_NAMES_SQL,
    "country_normalize": COUNTRY_NORMALIZE_SQL,
    "iata_normalize": IATA_NORMALIZE_SQL,
    "destinations_enriched": DESTINATIONS_ENRICHED_SQL,
    "poll_dedup": POLL_DEDUP_SQL,
    "latest_flight_state": LATEST_FLIGHT_STATE_SQL,
    "late_corrections": LATE_CORRECTIONS_SQL,
    "dimension_conflicts": DIMENSION_CONFLICTS_SQL,
    "duplicate_pages": DUPLICATE_PAGES_SQL,
    "daily_operations_summary": DAILY_OPERATIONS_SUMMARY_SQL,
    "hourly_delay_profile": HOURLY_DELAY_PROFILE_SQL,
    "airline_punctuality": AIRLINE_PUNCTUALITY_SQL,
    "destination_punctuality": DESTINATION_PUNCTUALITY_SQL,
    "flight_star_join": FLIGHT_STAR_JOIN_SQL,
    "unmatched_references": UNMATCHED_REFERENCES_SQL,
    "state_transitions": STATE_TRANSITIONS_SQL,
    "estimate_accuracy": ESTIMATE_ACCURACY_SQL,
    "page_quarantine": PAGE_QUARANTINE_SQL,
    "raw_ingestion": RAW_INGESTION_SQL,
    "terminal_punctuality": TERMINAL_PUNCTUALITY_SQL,
    "delay_by_congestion": DELAY_BY_CONGESTION_SQL,
    "ingest_airlines": INGEST_AIRLINES_SQL,
    "ingest_aircraft_types": INGEST_AIRCRAFT_TYPES_SQL,
    "append_evolve": APPEND_EVOLVE_SQL,
    "promote_dimensions": PROMOTE_DIMENSIONS_SQL,
    "raw_to_enriched": RAW_TO_ENRICHED_SQL,
    "enriched_to_curated": ENRICHED_TO_CURATED_SQL,
    "category_index": CATEGORY_INDEX_SQL,
    "latest_state_upsert": LATEST_STATE_UPSERT_SQL,
    "quality_profile": QUALITY_PROFILE_SQL,
    "streaming_enrichment": STREAMING_ENRICHMENT_SQL,
    "incremental_refresh": INCREMENTAL_REFRESH_SQL,
    "ingest_destinations": INGEST_DESTINATIONS_SQL,
    "belt_hourly_load": BELT_HOURLY_LOAD_SQL,
}
