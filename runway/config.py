"""Rule parameters shared by every stage.

The values are the feed's published vocabularies and the thresholds the
curated layer has always used. They live in one frozen object so a job can
override one of them without touching the code that applies it.
"""

from __future__ import annotations

from dataclasses import dataclass

# Flight state codes of the feed with their readable labels, in the order the
# enriched layer lists them.
STATE_VOCABULARY: tuple[tuple[str, str], ...] = (
    ("SCH", "Scheduled"),
    ("EXP", "Expectation Updated"),
    ("AIR", "Airborne"),
    ("ARR", "Arrival"),
    ("LND", "Landed"),
    ("DEP", "Departed"),
    ("CNX", "Cancelled"),
    ("BRD", "Boarding"),
    ("GCH", "Gate Changed"),
    ("GTD", "Guaranteed Departure"),
    ("FIB", "Filed But Not Active"),
    ("FIR", "Flight In Radar"),
)

# State codes that mark a flight as outbound or inbound.
DEPARTING_STATES: tuple[str, ...] = ("AIR", "DEP", "GTD", "BRD", "FIB", "FIR")
ARRIVING_STATES: tuple[str, ...] = ("ARR", "LND")

# Route EU / Schengen codes and their descriptions.
EU_STATUS_LABELS: tuple[tuple[str, str], ...] = (
    ("S", "In EU, Schengen area"),
    ("E", "In EU, not in Schengen area"),
    ("N", "Non-Schengen area"),
    ("O", "Outside EU"),
)
EU_STATUS_UNKNOWN = "Unknown EU or Schengen status"

# Known misspellings of destination countries and their repairs (whole value,
# case-sensitive, after trimming).
COUNTRY_FIXES: tuple[tuple[str, str], ...] = (
    ("French Polynes", "French Polynesia"),
    ("Surinam", "Suriname"),
    ("United Arab Emirates (the)United Arab Emirates (the)", "United Arab Emirates"),
)


@dataclass(frozen=True)
class FeedRules:
    """Parameters of the cleaning, curation and modelling rules."""

    hub: str = "AMS"
    # Zone of every minute text and of zone-less timestamp texts.
    zone: str = "UTC"
    state_vocabulary: tuple[tuple[str, str], ...] = STATE_VOCABULARY
    departing_states: tuple[str, ...] = DEPARTING_STATES
    arriving_states: tuple[str, ...] = ARRIVING_STATES
    cancelled_state: str = "CNX"
    diverted_state: str = "DIV"
    eu_labels: tuple[tuple[str, str], ...] = EU_STATUS_LABELS
    eu_unknown: str = EU_STATUS_UNKNOWN
    country_fixes: tuple[tuple[str, str], ...] = COUNTRY_FIXES
    # Orient routes by flightDirection alone instead of the state-based rule
    # (which shows inbound flights in AIR, FIB or FIR, and every cancelled
    # flight, as outbound).
    trust_direction: bool = False
    # Feed the category indexes to the classifier one-hot encoded instead of
    # as plain numbers.
    one_hot_categories: bool = False
    late_minutes: int = 40
    delayed_minutes: int = 1
    # Hash holdout: a flight id is a test id when the first 8 hex digits of
    # md5(salt + id), modulo 100, reach 100 - holdout_percent.
    holdout_salt: str = "42:"
    holdout_percent: int = 20
    split_seed: int = 42
    split_weights: tuple[float, float] = (0.8, 0.2)


DEFAULT_RULES = FeedRules()
