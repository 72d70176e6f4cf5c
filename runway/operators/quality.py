"""Data-quality profile of the raw flights table: rows, NULLs and unreadable values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.functions.text import list_text, map_value, object_text
from runway.functions.timestamps import parse_instant, parse_schedule_date, schedule_time
from runway.schemas import FLIGHT_TIMESTAMP_FIELDS, FLIGHTS_SCHEMA


def _list_member_unreadable(map_col: Column, key: str) -> Column:
    member = map_value(map_col, key)
    return member.isNotNull() & list_text(member).isNull()


def unparseable_rules() -> dict[str, Column]:
    """Per raw column: a predicate true for a present value that fails its rule."""
    rules: dict[str, Column] = {c: parse_instant(F.col(c)).isNull() for c in FLIGHT_TIMESTAMP_FIELDS}
    aircraft = object_text(F.col("aircraftType"), ("iataMain", "iataSub"))
    rules.update({
        "scheduleDate": parse_schedule_date(F.col("scheduleDate")).isNull(),
        "scheduleTime": schedule_time(F.col("scheduleTime")).isNull(),
        "aircraftType": aircraft["iataMain"].isNull() & aircraft["iataSub"].isNull(),
        "baggageClaim": _list_member_unreadable(F.col("baggageClaim"), "belts"),
        "publicFlightState": _list_member_unreadable(F.col("publicFlightState"), "flightStates"),
        "route": _list_member_unreadable(F.col("route"), "destinations"),
    })
    return rules


def quality_profile(raw: DataFrame) -> DataFrame:
    """One row per raw flights column: rows, nulls, unparseable.

    All 46 counters are computed in one aggregation (one scan, partial
    aggregation on every task), then unpivoted to 23 rows.
    """
    rules = unparseable_rules()
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in FLIGHTS_SCHEMA.fieldNames():
        present = F.col(field).isNotNull()
        aggs.append(F.count_if(~present).alias(f"n__{field}"))
        bad = present & rules[field] if field in rules else F.lit(False)
        aggs.append(F.count_if(bad).alias(f"u__{field}"))
    wide = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("column"), F.col("_rows").alias("rows"),
                 F.col(f"n__{f}").alias("nulls"), F.col(f"u__{f}").alias("unparseable"))
        for f in FLIGHTS_SCHEMA.fieldNames()
    ]))
    return wide.select(rows.alias("p")).select("p.*")
