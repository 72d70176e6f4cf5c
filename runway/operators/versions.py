"""Poll history: copies, versions, the latest state of each flight and its changes.

The raw flights table holds one row per flight record per poll. Rows with the
same ``id`` and ``lastUpdatedAt`` text are copies of one version. Version
ordering reads ``lastUpdatedAt`` at full precision with its offset; unreadable
texts rank below readable ones and remaining ties go to the greatest text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions import states as S
from runway.functions.timestamps import minute_text_to_instant, parse_instant, to_minute_text

LATEST_ORDER_COLUMNS = ("_readable", "_instant", "_raw_text")


def version_order(raw_text: Column) -> dict[str, Column]:
    """Columns that order versions newest first when sorted descending."""
    instant = parse_instant(raw_text)
    return {
        "_readable": instant.isNotNull(),
        "_instant": instant,
        "_raw_text": raw_text,
    }


def newest_first(partition: str = "id") -> Window:
    """Window over each id ordering its versions newest first."""
    return Window.partitionBy(partition).orderBy(*[F.col(c).desc_nulls_last() for c in LATEST_ORDER_COLUMNS])


def keep_newest(df: DataFrame, raw_text_col: str, partition: str = "id") -> DataFrame:
    """One row per ``partition`` value: the newest version by the version order.

    A ``row_number() == 1`` filter, which Spark plans with a partial group
    limit before the shuffle, so only each task's newest rows per id move.
    """
    ranked = df.withColumns(version_order(F.col(raw_text_col))).withColumn(
        "_rank", F.row_number().over(newest_first(partition))
    )
    return ranked.filter(F.col("_rank") == 1).drop("_rank", *LATEST_ORDER_COLUMNS)


def poll_copies(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct (id, lastUpdatedAt) with ``copies``, the rows of that version.

    ``extra`` columns must be equal across copies (every raw column is); they
    join the grouping keys so the aggregation stays a hash aggregation.
    """
    return raw.groupBy("id", "lastUpdatedAt", *extra).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_history(raw: DataFrame) -> DataFrame:
    """The raw history with each version once, all raw columns kept, plus ``copies``."""
    others = [c for c in raw.columns if c not in ("id", "lastUpdatedAt")]
    grouped = raw.groupBy("id", "lastUpdatedAt").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value(F.struct(*others)).alias("_row")
    )
    return grouped.select(*[F.col(c) if c in ("id", "lastUpdatedAt") else F.col(f"_row.{c}") for c in raw.columns], "copies")


def latest_flight_state(raw: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Newest poll of each flight id with its poll and version counts.

    Copies collapse in a partial aggregation first; counts per id come from a
    second aggregation and the newest version from the partial group limit,
    so no step gathers all rows of one id into one task.
    """
    versions = poll_copies(
        raw.withColumn("PublicFlightStates_abbrev", S.state_codes(S.raw_states(F.col("publicFlightState")), rules)),
        extra=("flightDirection", "PublicFlightStates_abbrev"),
    )
    counts = versions.groupBy("id").agg(
        F.sum("copies").cast("bigint").alias("polls"),
        F.count("lastUpdatedAt").alias("versions"),
    )
    newest = keep_newest(versions, "lastUpdatedAt").select("id", "lastUpdatedAt", "flightDirection",
                                                           "PublicFlightStates_abbrev")
    return newest.join(counts, "id").select(
        "id", "lastUpdatedAt", "flightDirection", "PublicFlightStates_abbrev", "polls", "versions"
    )


def latest_polls(curated: DataFrame, raw_text_col: str = "raw_lastUpdatedAt") -> DataFrame:
    """The curated row of each id's newest raw version (``raw_text_col`` holds the raw text)."""
    return keep_newest(curated, raw_text_col)


def state_transitions(raw: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Count moves between state code texts from one readable version to the next.

    The previous version of each row is found in two bounded steps, so no
    task receives all versions of one flight: a lag within (id, hour of the
    version instant), then, for the first version of each hour, the last
    codes of the flight's previous hour with versions (a lag over one row per
    id and hour).
    """
    versions = poll_copies(
        raw.withColumn("codes", S.state_codes(S.raw_states(F.col("publicFlightState")), rules)),
        extra=("codes",),
    ).withColumn("_instant", parse_instant(F.col("lastUpdatedAt"))).filter(F.col("_instant").isNotNull())
    versions = versions.withColumn("_hour", F.floor(F.unix_micros("_instant") / F.lit(3600 * 1_000_000)))
    within = Window.partitionBy("id", "_hour").orderBy("_instant", "lastUpdatedAt")
    pairs = versions.withColumn("_prev", F.lag("codes").over(within))
    hours = versions.groupBy("id", "_hour").agg(
        F.max_by("codes", F.struct("_instant", "lastUpdatedAt")).alias("_last")
    ).withColumn("_prev_hour_last", F.lag("_last").over(Window.partitionBy("id").orderBy("_hour")))
    pairs = pairs.join(hours.select("id", "_hour", "_prev_hour_last"), ["id", "_hour"])
    pairs = pairs.withColumn("from_states", F.coalesce("_prev", "_prev_hour_last"))
    changed = pairs.filter(F.col("from_states").isNotNull() & (F.col("from_states") != F.col("codes")))
    return changed.groupBy("from_states", F.col("codes").alias("to_states")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def late_corrections(raw: DataFrame) -> DataFrame:
    """Versions published more than 24 hours after their scheduled instant."""
    versions = raw.select("id", "lastUpdatedAt", "scheduleDate", "scheduleDateTime").distinct()
    updated = parse_instant(F.col("lastUpdatedAt"))
    scheduled = parse_instant(F.col("scheduleDateTime"))
    gap = F.unix_micros(updated) - F.unix_micros(scheduled)
    return versions.withColumn("_gap", gap).filter(F.col("_gap") > F.lit(24 * 3600 * 1_000_000)).select(
        "id", "lastUpdatedAt", "scheduleDate",
        F.floor(F.col("_gap") / F.lit(3600 * 1_000_000)).cast("bigint").alias("hours_late"),
    )


def estimate_accuracy(raw: DataFrame) -> DataFrame:
    """Landing-estimate error by whole hours before the actual landing.

    Uses flights whose newest poll has an actual landing time A, and their
    distinct versions with an estimate E published at a readable instant U
    before A. hours_before = floor((A - U) in hours), error = |E - A| minutes.
    The newest poll per id is found with the partial group limit and joined
    back by id (a skewed id is split by adaptive execution, not sent whole to
    one task).
    """
    versions = raw.select("id", "lastUpdatedAt", "actualLandingTime", "estimatedLandingTime").distinct()
    finals = keep_newest(versions, "lastUpdatedAt").select(
        "id", to_minute_text(F.col("actualLandingTime")).alias("_final")
    ).filter(F.col("_final").isNotNull())
    candidates = versions.select(
        "id",
        to_minute_text(F.col("estimatedLandingTime")).alias("_estimated"),
        parse_instant(F.col("lastUpdatedAt")).alias("_instant"),
    ).filter(F.col("_estimated").isNotNull() & F.col("_instant").isNotNull())
    used = candidates.join(finals, "id")
    final_instant = minute_text_to_instant(F.col("_final"))
    used = used.filter(F.col("_instant") < final_instant)
    lead_micros = F.unix_micros(final_instant) - F.unix_micros(F.col("_instant"))
    error = F.abs(F.timestamp_diff("MINUTE", minute_text_to_instant(F.col("_estimated")), final_instant)).cast("int")
    scored = used.select(
        F.floor(lead_micros / F.lit(3600 * 1_000_000)).cast("int").alias("hours_before"),
        error.alias("error"),
    )
    return scored.groupBy("hours_before").agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("error").alias("mean_abs_error_min"),
        F.max("error").alias("max_abs_error_min"),
    )
