"""Raw -> enriched: flight cleaning and destination cleaning.

Every rule is a row-local projection, so enrichment plans as a single scan and
projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions import destinations as D
from runway.functions import routes as R
from runway.functions import states as S
from runway.functions.text import object_text
from runway.functions.timestamps import schedule_time, to_minute_text
from runway.schemas import ENRICHED_DESTINATION_COLUMNS, ENRICHED_FLIGHT_COLUMNS, FLIGHT_TIMESTAMP_FIELDS

# Extra columns an enrichment can carry for later stages (not part of the table).
RAW_LAST_UPDATED = "raw_lastUpdatedAt"
LAST_STOP = "last_stop"
BELTS = "belts"


def flight_rule_columns(raw: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Add the parsed texts every enriched field derives from.

    ``_states``, ``_stops`` and ``_aircraft`` are parsed once and referenced by
    several output fields.
    """
    return raw.withColumns({
        "_states": S.raw_states(F.col("publicFlightState")),
        "_stops": R.route_stops(F.col("route")),
        "_aircraft": object_text(F.col("aircraftType"), ("iataMain", "iataSub")),
    })


def enrich_flights(raw: DataFrame, rules: FeedRules = DEFAULT_RULES, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 27-column enriched flights table; one row per raw row.

    ``carry`` may name ``raw_lastUpdatedAt``, ``last_stop``, ``belts`` (the
    parsed belt list) and further columns of ``raw``, appended after the 27
    columns for stages that need them.
    """
    df = flight_rule_columns(raw, rules)
    states, direction = F.col("_states"), F.col("flightDirection")
    fields = {name: to_minute_text(F.col(name)) for name in FLIGHT_TIMESTAMP_FIELDS}
    fields.update({
        "destination_route": R.directed_route(direction, states, R.route_path(F.col("_stops")), rules),
        "PublicFlightStates_abbrev": S.state_codes(states, rules),
        "PublicFlightStates_exp": S.state_labels(states, rules),
        "baggageClaim": R.baggage_belt(F.col("baggageClaim")),
        "iataMain": F.col("_aircraft")["iataMain"],
        "iataSub": F.col("_aircraft")["iataSub"],
        "IsIn_EU": R.eu_status(F.col("route"), rules),
        "Visa_Required": R.visa_required(F.col("route")),
        "scheduleTime": schedule_time(F.col("scheduleTime")),
    })
    extra = {
        RAW_LAST_UPDATED: F.col("lastUpdatedAt"),
        LAST_STOP: F.try_element_at(F.col("_stops"), F.lit(-1)),
        BELTS: R.belt_list(F.col("baggageClaim")),
    }
    out = [fields[c].alias(c) if c in fields else F.col(c) for c in ENRICHED_FLIGHT_COLUMNS]
    out += [extra.get(c, F.col(c)).alias(c) for c in carry]
    return df.select(*out)


def enrich_destinations(raw: DataFrame, rules: FeedRules = DEFAULT_RULES, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 4-column enriched destinations table; one row per raw row.

    ``carry`` names input columns to keep after the four.
    """
    parts = D.name_parts(F.col("publicName"))
    return raw.select(
        D.country_normalize(F.col("country"), rules).alias("country"),
        D.iata_normalize(F.col("iata")).alias("iata"),
        D.dutch_name(parts).alias("publicName_dutch"),
        D.english_name(parts).alias("publicName_english"),
        *carry,
    ).select(*ENRICHED_DESTINATION_COLUMNS, *carry)
