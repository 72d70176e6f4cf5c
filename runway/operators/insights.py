"""Reports over curated flights: punctuality, congestion and approximate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions.punctuality import is_late_or_delayed
from runway.functions.timestamps import parse_schedule_date
from runway.operators.curate import congestion_profile
from runway.operators.joins import left_join_unique


def _status_is(name: str):
    return F.coalesce(F.col("flight_punctuality_status") == F.lit(name), F.lit(False))


def punctuality_summary(curated: DataFrame) -> DataFrame:
    """Rows and mean delay per punctuality class over all curated rows."""
    return curated.groupBy("flight_punctuality_status").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.avg("delay_minutes").alias("avg_delay_min"),
    )


def weekday_punctuality(curated: DataFrame) -> DataFrame:
    """Class counts and shares per ISO weekday (1 Monday .. 7 Sunday) of the schedule date."""
    weekday = (F.weekday(parse_schedule_date(F.col("scheduleDate"))) + 1).cast("int")
    counts = curated.withColumn("weekday", weekday).groupBy("weekday").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(_status_is("Late")).alias("late"),
        F.count_if(_status_is("Delayed")).alias("delayed"),
        F.count_if(_status_is("Early")).alias("early"),
        F.count_if(_status_is("OnTime")).alias("on_time"),
        F.count_if(_status_is("Cancelled")).alias("cancelled"),
        F.count_if(_status_is("Diverted")).alias("diverted"),
    )
    return counts.withColumns({
        "share_late_or_delayed": (F.col("late") + F.col("delayed")) / F.col("flights"),
        "share_delayed": F.col("delayed") / F.col("flights"),
        "share_early": F.col("early") / F.col("flights"),
    })


def daily_operations_summary(latest: DataFrame) -> DataFrame:
    """Per schedule date over each flight's newest poll."""
    arrival = F.coalesce(F.col("flightDirection") == F.lit("A"), F.lit(False))
    return latest.groupBy("scheduleDate").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(arrival).alias("arrivals"),
        F.count_if(F.coalesce(F.col("flightDirection") == F.lit("D"), F.lit(False))).alias("departures"),
        F.count_if(_status_is("Cancelled")).alias("cancelled"),
        F.count_if(is_late_or_delayed(F.col("flight_punctuality_status"))).alias("late_or_delayed"),
        F.avg(F.when(arrival, F.col("delay_minutes"))).alias("avg_delay_min"),
    )


def _punctuality_by(latest: DataFrame, key) -> DataFrame:
    late = is_late_or_delayed(F.col("flight_punctuality_status"))
    return latest.groupBy(key).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(late).alias("late_or_delayed"),
        F.count_if(_status_is("Cancelled")).alias("cancelled"),
        F.avg("delay_minutes").alias("avg_delay_min"),
    ).withColumn("share_late_or_delayed", F.col("late_or_delayed") / F.col("flights"))


def airline_punctuality(latest: DataFrame, airline_names: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Punctuality per airline over newest polls, ranked best first, with the airline name."""
    per_airline = _punctuality_by(latest, "airlineCode")
    named = left_join_unique(per_airline, airline_names, ["airlineCode"])
    return named.select(
        "airlineCode", "airline_name", "flights", "late_or_delayed", "cancelled",
        "share_late_or_delayed", "avg_delay_min",
    )


def destination_punctuality(latest: DataFrame, destination_attributes: DataFrame,
                            rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Punctuality per last route stop over newest polls, with the airport's country."""
    per_stop = _punctuality_by(latest, "last_stop")
    attrs = destination_attributes.select("last_stop", F.col("destination_country").alias("country"))
    joined = left_join_unique(per_stop, attrs, ["last_stop"])
    return joined.select(
        F.col("last_stop").alias("stop"), "country", "flights", "late_or_delayed",
        "share_late_or_delayed", "avg_delay_min",
    )


def hourly_delay_profile(latest: DataFrame) -> DataFrame:
    """Share of delayed arrivals per traffic hour over newest polls."""
    arrivals = latest.filter(F.col("flightDirection") == F.lit("A"))
    return _punctuality_by(arrivals, "traffic_hour").select(
        "traffic_hour", "flights", "late_or_delayed", "share_late_or_delayed", "avg_delay_min"
    )


def hourly_congestion_profile(curated: DataFrame) -> DataFrame:
    """Congestion per (scheduleDate, traffic_hour, terminal) for dashboards."""
    return congestion_profile(curated.select("scheduleDate", "traffic_hour", "terminal")).select(
        "scheduleDate", "traffic_hour", "terminal", "terminal_polls", "airport_polls", "congestion_index"
    )


def delay_quantiles_approx(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile delay per airline (relative rank error 1/accuracy)."""
    known = curated.filter(F.col("delay_minutes").isNotNull())
    q = F.percentile_approx("delay_minutes", [0.5, 0.9], accuracy)
    return known.groupBy("airlineCode").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "airlineCode", "rows", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def distinct_flights_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Polls and approximate distinct flight ids per schedule date (HyperLogLog++)."""
    return raw.groupBy("scheduleDate").agg(
        F.count(F.lit(1)).alias("polls"),
        F.approx_count_distinct("id", rsd).alias("flights_approx"),
    )


def terminal_punctuality(latest: DataFrame) -> DataFrame:
    """Punctuality per terminal (NULL as a value) over each flight's newest poll."""
    return _punctuality_by(latest, "terminal").select(
        "terminal", "flights", "late_or_delayed", "cancelled", "share_late_or_delayed", "avg_delay_min"
    )


def delay_by_congestion(curated: DataFrame, bands: int = 10) -> DataFrame:
    """Delay share of arrivals per congestion band.

    Uses curated arrival polls (direction exactly A) that could train the
    delay model (known delay, neither cancelled nor diverted). The band is the
    congestion index floored to a multiple of 1/bands; the busiest hours
    (index 1.0) join the top band.
    """
    status = F.col("flight_punctuality_status")
    arrivals = curated.filter(
        (F.col("flightDirection") == F.lit("A")) & F.col("delay_minutes").isNotNull()
        & ~F.coalesce(status.isin("Cancelled", "Diverted"), F.lit(False))
    )
    band = F.least(F.floor(F.col("congestion_index") * bands), F.lit(bands - 1)) / F.lit(float(bands))
    return arrivals.withColumn("congestion_band", band).groupBy("congestion_band").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(is_late_or_delayed(status)).alias("late_or_delayed"),
        F.avg("delay_minutes").alias("avg_delay_min"),
    ).withColumn("share_late_or_delayed", F.col("late_or_delayed") / F.col("polls")).select(
        "congestion_band", "polls", "late_or_delayed", "share_late_or_delayed", "avg_delay_min"
    )


def belt_hourly_load(latest: DataFrame) -> DataFrame:
    """Arriving flights per baggage belt, schedule date and traffic hour.

    Uses each flight's newest poll (needs ``belts``); a flight listed on two
    belts counts on both, and a belt listed twice counts once. Flights without
    belts are left out.
    """
    arrivals = latest.filter(F.col("flightDirection") == F.lit("A"))
    per_belt = arrivals.select(
        "id", "scheduleDate", "traffic_hour", F.explode(F.array_distinct(F.col("belts"))).alias("belt")
    ).filter(F.col("belt").isNotNull())
    return per_belt.groupBy("scheduleDate", "traffic_hour", "belt").agg(F.count(F.lit(1)).alias("flights"))
