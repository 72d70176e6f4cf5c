"""Timestamp texts of the feed: validation, parsing and minute rendering.

A valid timestamp text is ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm`` with
optional ``:ss`` and fraction, then an optional offset (``Z`` or ``+HH:mm``);
without an offset the time is UTC. Malformed values (day-first dates, ``TBA``,
zero dates, empty text) become NULL and never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WITH_SECONDS_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
# Texts with minutes but no seconds get ":00" so Spark's cast reads them with an offset too.
MISSING_SECONDS_PATTERN = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
SCHEDULE_TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_instant(text: Column) -> Column:
    """Parse a feed timestamp text to an instant at full precision.

    Out-of-range fields make ``try_cast`` return NULL. Zone-less texts are read
    in the session zone, which the jobs pin to UTC.
    """
    complete = F.regexp_replace(text, MISSING_SECONDS_PATTERN, "$1:00$2")
    return F.when(text.rlike(WITH_SECONDS_PATTERN), text.try_cast("timestamp")).when(
        text.rlike(MISSING_SECONDS_PATTERN), complete.try_cast("timestamp"))


def minute_text(instant: Column) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm``; seconds are cut, not rounded."""
    return F.date_format(instant, MINUTE_FORMAT)


def to_minute_text(text: Column) -> Column:
    """Feed timestamp text -> UTC minute text, or NULL when unreadable."""
    return minute_text(parse_instant(text))


def minute_text_to_instant(minute: Column) -> Column:
    """Read a UTC minute text back as an instant."""
    return minute.try_cast("timestamp")


def minutes_between(start_minute: Column, end_minute: Column) -> Column:
    """Whole minutes from one minute text to another; NULL if either is NULL."""
    return F.timestamp_diff(
        "MINUTE", minute_text_to_instant(start_minute), minute_text_to_instant(end_minute)
    ).cast("int")


def hour_of_minute_text(minute: Column) -> Column:
    """Hour 0-23 of a minute text ``yyyy-MM-dd HH:mm``."""
    return F.substring(minute, 12, 2).cast("int")


def schedule_time(text: Column) -> Column:
    """``HH:mm:ss`` with fields in range -> ``HH:mm``; any other form gives NULL."""
    return F.when(text.rlike(SCHEDULE_TIME_PATTERN), F.substring(text, 1, 5))


def parse_schedule_date(text: Column) -> Column:
    """Read a ``yyyy-MM-dd`` date text; other forms give NULL."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).cast("date")
