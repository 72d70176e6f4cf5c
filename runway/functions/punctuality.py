"""Curation rules: traffic time, event time, delay and punctuality class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions.states import abbrev_has
from runway.functions.timestamps import hour_of_minute_text, minutes_between

PUNCTUALITY_CLASSES = ("Cancelled", "Diverted", "Late", "Delayed", "Early", "OnTime")
DELAYED_CLASSES = ("Late", "Delayed")


def traffic_time(direction: Column, actual: Column, estimated: Column, scheduled: Column) -> Column:
    """Arrivals (direction exactly ``A``): actual, else estimated, else scheduled.

    Every other direction, NULL and lower case included, uses the schedule.
    """
    return F.when(direction == F.lit("A"), F.coalesce(actual, estimated, scheduled)).otherwise(scheduled)


def traffic_hour(traffic_minute: Column) -> Column:
    """UTC hour 0-23 of the traffic minute text."""
    return hour_of_minute_text(traffic_minute)


def flight_event_time(actual: Column, estimated: Column, scheduled: Column) -> Column:
    """Best known event time whatever the direction."""
    return F.coalesce(actual, estimated, scheduled)


def delay_minutes(scheduled: Column, event: Column) -> Column:
    """Minutes from schedule to event; negative is early, NULL without a schedule."""
    return minutes_between(scheduled, event)


def punctuality_status(abbrev: Column, delay: Column, rules: FeedRules = DEFAULT_RULES) -> Column:
    """First match wins: Cancelled, Diverted, Late, Delayed, Early, else OnTime."""
    return (
        F.when(abbrev_has(abbrev, rules.cancelled_state), F.lit("Cancelled"))
        .when(abbrev_has(abbrev, rules.diverted_state), F.lit("Diverted"))
        .when(delay >= rules.late_minutes, F.lit("Late"))
        .when(delay >= rules.delayed_minutes, F.lit("Delayed"))
        .when(delay <= -rules.delayed_minutes, F.lit("Early"))
        .otherwise(F.lit("OnTime"))
    )


def delay_label(status: Column) -> Column:
    """1.0 for Late or Delayed, else 0.0; never NULL."""
    return F.when(status.isin(*DELAYED_CLASSES), F.lit(1.0)).otherwise(F.lit(0.0))


def is_late_or_delayed(status: Column) -> Column:
    """True for the Late and Delayed classes; never NULL."""
    return F.coalesce(status.isin(*DELAYED_CLASSES), F.lit(False))
