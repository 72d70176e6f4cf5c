"""Raw table schemas of the flight feed, and the envelope key of each endpoint."""

from __future__ import annotations

from pyspark.sql import types as T

STRING_MAP = T.MapType(T.StringType(), T.StringType())

# Field metadata marking a raw string field that holds a JSON object's text.
OBJECT_TEXT = {"json_object_text": True}

# The 23 fields of a flight record, in feed order, with their raw types.
FLIGHTS_SCHEMA = T.StructType([
    T.StructField("lastUpdatedAt", T.StringType()),
    T.StructField("actualLandingTime", T.StringType()),
    T.StructField("aircraftType", T.StringType(), metadata=OBJECT_TEXT),
    T.StructField("baggageClaim", STRING_MAP),
    T.StructField("estimatedLandingTime", T.StringType()),
    T.StructField("expectedTimeOnBelt", T.StringType()),
    T.StructField("flightDirection", T.StringType()),
    T.StructField("flightName", T.StringType()),
    T.StructField("flightNumber", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("isOperationalFlight", T.BooleanType()),
    T.StructField("mainFlight", T.StringType()),
    T.StructField("prefixIATA", T.StringType()),
    T.StructField("prefixICAO", T.StringType()),
    T.StructField("airlineCode", T.IntegerType()),
    T.StructField("publicFlightState", STRING_MAP),
    T.StructField("route", STRING_MAP),
    T.StructField("scheduleDateTime", T.StringType()),
    T.StructField("scheduleDate", T.StringType()),
    T.StructField("scheduleTime", T.StringType()),
    T.StructField("serviceType", T.StringType()),
    T.StructField("terminal", T.IntegerType()),
    T.StructField("schemaVersion", T.StringType()),
])

AIRCRAFT_TYPES_SCHEMA = T.StructType([
    T.StructField("iataMain", T.StringType()),
    T.StructField("iataSub", T.StringType()),
    T.StructField("longDescription", T.StringType()),
    T.StructField("shortDescription", T.StringType()),
])

AIRLINES_SCHEMA = T.StructType([
    T.StructField("iata", T.StringType()),
    T.StructField("icao", T.StringType()),
    T.StructField("nvls", T.IntegerType()),
    T.StructField("publicName", T.StringType()),
])

DESTINATIONS_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("iata", T.StringType()),
    T.StructField("publicName", T.StringType(), metadata=OBJECT_TEXT),
])



def is_object_text(field: T.StructField) -> bool:
    """True for a raw string field that keeps a JSON object as its text."""
    return bool(field.metadata.get("json_object_text"))

# Endpoint name -> (envelope key of the page body, raw schema, raw table name).
ENDPOINTS: dict[str, tuple[str, T.StructType, str]] = {
    "flights": ("flights", FLIGHTS_SCHEMA, "flights"),
    "aircrafttypes": ("aircraftTypes", AIRCRAFT_TYPES_SCHEMA, "aircrafttypes"),
    "airlines": ("airlines", AIRLINES_SCHEMA, "airlines"),
    "destinations": ("destinations", DESTINATIONS_SCHEMA, "destinations"),
}

FEED_PAGES_SCHEMA = T.StructType([
    T.StructField("page_uid", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ENRICHED_FLIGHT_COLUMNS: tuple[str, ...] = (
    "id", "lastUpdatedAt", "flightName", "mainFlight", "flightNumber", "scheduleDate",
    "scheduleTime", "scheduleDateTime", "flightDirection", "destination_route",
    "PublicFlightStates_abbrev", "PublicFlightStates_exp", "estimatedLandingTime",
    "actualLandingTime", "expectedTimeOnBelt", "terminal", "baggageClaim", "prefixIATA",
    "prefixICAO", "airlineCode", "serviceType", "iataMain", "iataSub",
    "isOperationalFlight", "schemaVersion", "IsIn_EU", "Visa_Required",
)

CURATED_EXTRA_COLUMNS: tuple[str, ...] = (
    "traffic_time", "traffic_hour", "no_flights_in_airport", "no_flights_in_terminal",
    "congestion_index", "delay_minutes", "flight_event_time", "flight_punctuality_status",
)

CURATED_FLIGHT_COLUMNS: tuple[str, ...] = ENRICHED_FLIGHT_COLUMNS + CURATED_EXTRA_COLUMNS

ENRICHED_DESTINATION_COLUMNS: tuple[str, ...] = (
    "country", "iata", "publicName_dutch", "publicName_english",
)

# The five timestamp fields of a flight record.
FLIGHT_TIMESTAMP_FIELDS: tuple[str, ...] = (
    "lastUpdatedAt", "actualLandingTime", "estimatedLandingTime",
    "expectedTimeOnBelt", "scheduleDateTime",
)
