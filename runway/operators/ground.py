"""Ground operations from off-block and takeoff messages: departure delays, taxiway queues, aircraft on the ground, connections.

The flight feed has no departure times; messages of a second source supply
them. A later message corrects an earlier one. Rows named ``latest`` are curated
flights, one per id (the newest poll); ``times`` comes from ``event_times``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions.punctuality import delay_minutes, punctuality_status
from runway.functions.timestamps import minute_text, minute_text_to_instant

#: A takeoff counts as one of the same departure within so many hours after off-block.
LONGEST_TAXI_HOURS = 6
_MINUTE_MICROS = 60 * 1_000_000


def event_times(messages: DataFrame) -> DataFrame:
    """``flight_id``, ``off_block_at`` and ``takeoff_at`` of every flight with messages.

    The message sent last counts, the greatest ``message_uid`` among those sent at the same moment.
    """
    def newest(event: str) -> Column:
        return F.max_by("event_at", F.when(F.col("event") == event, F.struct("sent_at", "message_uid"))).alias(f"{event}_at")

    times = messages.groupBy("flight_id").agg(newest("off_block"), newest("takeoff"))
    return times.where("off_block_at IS NOT NULL OR takeoff_at IS NOT NULL")


def taxi_micros() -> Column:
    """Microseconds from off-block to takeoff; NULL unless takeoff follows within the longest taxi time."""
    gap = F.unix_micros("takeoff_at") - F.unix_micros("off_block_at")
    return F.when((gap > 0) & (gap <= LONGEST_TAXI_HOURS * 60 * _MINUTE_MICROS), gap)


def with_event_times(latest: DataFrame, times: DataFrame) -> DataFrame:
    """Flights with their event times; flights without messages stay."""
    return latest.join(times, latest["id"] == times["flight_id"], "left").drop("flight_id")


def departure_delays(latest: DataFrame, times: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Delay, taxi time and punctuality of every departure (direction exactly ``D``), with or without messages."""
    df = with_event_times(latest.where("flightDirection = 'D'"), times)
    delay = delay_minutes(F.col("scheduleDateTime"), minute_text(F.col("off_block_at")))
    return df.select(
        "id", "scheduleDateTime", "off_block_at", "takeoff_at", delay.alias("delay_minutes"),
        F.floor(taxi_micros() / _MINUTE_MICROS).cast("int").alias("taxi_minutes"),
        punctuality_status(F.col("PublicFlightStates_abbrev"), delay, rules).alias("status"))


def taxiway_load(times: DataFrame) -> DataFrame:
    """Per clock hour: aircraft that left the block, the most taxiing at one instant, and the mean taxi time.

    Each taxi is cut at the hours it runs through, so every hour is swept by
    itself. Within an hour only distinct instants are sorted, each with the net
    change of all aircraft that start or stop taxiing then.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    taxis = times.withColumn("micros", taxi_micros()).where("micros IS NOT NULL")
    last = F.date_trunc("hour", F.col("takeoff_at") - F.expr("INTERVAL 1 MICROSECOND"))
    pieces = taxis.withColumn("hour_start", F.explode(F.sequence(F.date_trunc("hour", "off_block_at"), last, hour)))
    left_here = (F.col("off_block_at") >= F.col("hour_start")).cast("int")
    changes = pieces.select("hour_start", F.inline(F.array(
        F.struct(F.greatest("off_block_at", "hour_start").alias("at"), F.lit(1).alias("change"), left_here.alias("outs"),
                 (left_here * F.col("micros")).alias("micros")),
        F.struct(F.least(F.col("takeoff_at"), F.col("hour_start") + hour).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("outs"),
                 F.lit(0).cast("long").alias("micros")))))
    instants = changes.groupBy("hour_start", "at").agg(*[F.sum(c).alias(c) for c in ("change", "outs", "micros")])
    swept = instants.withColumn("taxiing", F.sum("change").over(Window.partitionBy("hour_start").orderBy("at")))
    return swept.groupBy("hour_start").agg(
        F.sum("outs").alias("taxi_outs"), F.max("taxiing").alias("peak_taxiing"),
        (F.try_divide(F.sum("micros"), F.sum("outs")) / _MINUTE_MICROS).alias("avg_taxi_min"))


def aircraft_on_ground(latest: DataFrame, times: DataFrame) -> DataFrame:
    """Per clock hour with a movement: arrivals, departures, and the most and the last aircraft on the ground.

    Arrivals count at their traffic time. Departures count at takeoff if it
    fits the off-block time, else off-block, takeoff or the schedule, whichever
    is there first. The lowest balance of the whole period is the ground's zero,
    so aircraft that stood there from the start count.
    """
    flights = with_event_times(latest.where("flight_punctuality_status <> 'Cancelled' AND flightDirection IN ('A', 'D')"), times)
    left = F.coalesce(F.when(taxi_micros().isNotNull(), F.col("takeoff_at")), "off_block_at", "takeoff_at",
                      minute_text_to_instant(F.col("scheduleDateTime")))
    arrives = F.col("flightDirection") == "A"
    at = F.date_trunc("minute", F.when(arrives, minute_text_to_instant(F.col("traffic_time"))).otherwise(left))
    minutes = flights.select(at.alias("minute"), arrives.cast("int").alias("arrived")).where("minute IS NOT NULL").groupBy("minute").agg(
        F.sum("arrived").alias("arrivals"), F.sum(1 - F.col("arrived")).alias("departures"))
    minutes = minutes.withColumn("hour_start", F.date_trunc("hour", "minute"))
    within = F.sum(F.col("arrivals") - F.col("departures")).over(Window.partitionBy("hour_start").orderBy("minute"))
    quiet_start = F.min("minute") > F.col("hour_start")
    hours = minutes.withColumn("balance", within).groupBy("hour_start").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"), F.min("balance").alias("low"),
        F.greatest(F.max("balance"), F.when(quiet_start, 0)).alias("high"))
    # From here on there is one row per clock hour, so one task can take them all.
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("before", F.coalesce(F.sum(F.col("arrivals") - F.col("departures")).over(earlier), F.lit(0)))
    hours = hours.withColumn("zero", F.least(F.lit(0), F.min(F.col("before") + F.col("low")).over(Window.partitionBy())))
    return hours.select("hour_start", "arrivals", "departures", (F.col("before") + F.col("high") - F.col("zero")).alias("peak_on_ground"),
                        (F.col("before") + F.col("arrivals") - F.col("departures") - F.col("zero")).alias("end_on_ground"))


def missed_connections(latest: DataFrame, times: DataFrame, least_minutes: int = 45, most_minutes: int = 240) -> DataFrame:
    """Per arrival: departures planned as connections, and those that its late landing puts out of reach.

    Arrivals meet departures hour by hour of the schedule, and departures of
    equal times are counted before they are joined.
    """
    flights = with_event_times(latest.where("flight_punctuality_status <> 'Cancelled'"), times)
    minute = lambda c: F.floor(F.unix_seconds(c) / 60)
    scheduled = minute(minute_text_to_instant(F.col("scheduleDateTime")))
    departures = flights.where("flightDirection = 'D' AND scheduleDateTime IS NOT NULL").select(
        scheduled.alias("planned"), F.coalesce(minute(F.col("off_block_at")), scheduled).alias("leaves")) \
        .groupBy("planned", "leaves").agg(F.count("*").alias("n")).withColumn("hour", F.floor(F.col("planned") / 60))
    arrivals = flights.where("flightDirection = 'A' AND scheduleDateTime IS NOT NULL AND actualLandingTime IS NOT NULL").select(
        "id", "delay_minutes", scheduled.alias("due"), minute(minute_text_to_instant(F.col("actualLandingTime"))).alias("landed"))
    first, last = F.col("due") + least_minutes, F.col("due") + most_minutes
    reach = arrivals.withColumn("hour", F.explode(F.sequence(F.floor(first / 60), F.floor(last / 60))))
    # The schedule's limits sit in the count, not in the join, so an arrival without connections keeps its row.
    planned = F.when(F.col("planned").between(first, last), F.col("n")).otherwise(0)
    missed = F.when(F.col("leaves") < F.col("landed") + least_minutes, planned).otherwise(0)
    return reach.join(departures, "hour", "left").groupBy("id", "delay_minutes").agg(
        F.sum(planned).alias("connections"), F.sum(missed).alias("missed"))
