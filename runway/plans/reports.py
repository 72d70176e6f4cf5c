"""One function per report or job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of landed Parquet tables (``flights``,
``feed_pages``, ``airlines``, ``aircraft_types``, ``destinations``). Each
function reads what it needs, runs the operators over the whole tables and
returns a DataFrame. Jobs that write tables do so in a fresh lakehouse under
the session's shared folder and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.config import DEFAULT_RULES
from runway.functions import destinations as D
from runway.functions import routes as R
from runway.functions import states as S
from runway.functions.text import object_text
from runway.functions.timestamps import schedule_time as schedule_time_rule
from runway.functions.timestamps import to_minute_text
from runway.operators import delay_model as M
from runway.operators import dimensions as DIM
from runway.operators import insights as INS
from runway.operators import versions as V
from runway.operators.curate import CONGESTION_KEYS, curate_flights, with_congestion, with_row_rules
from runway.operators.enrich import BELTS, LAST_STOP, RAW_LAST_UPDATED, enrich_destinations, enrich_flights
from runway.operators.quality import quality_profile as profile_columns
from runway.plans import incremental as INC
from runway.plans import ingestion as ING
from runway.plans import modelling as MOD
from runway.plans import refine as REF
from runway.schemas import CURATED_FLIGHT_COLUMNS, ENRICHED_FLIGHT_COLUMNS, FLIGHTS_SCHEMA
from runway.session import ensure_checkpoint_dir, pin_zone, read_table, run_location
from runway.sources import pages as PG
from runway.sources import tables as TB
from runway.sources.csv_files import read_csv, write_csv
from runway.sources.tables import Lakehouse, overwrite_table
from runway.streaming import alerts as ALERT
from runway.streaming import pages as STREAM

RAW_COLUMNS = tuple(FLIGHTS_SCHEMA.fieldNames())
CARRY = (RAW_LAST_UPDATED, LAST_STOP, BELTS)


# ---------------------------------------------------------------- inputs

def raw_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flight polls of a landed folder, in feed column order."""
    pin_zone(spark)
    return read_table(spark, tables_dir, "flights").select(*RAW_COLUMNS)


def feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API pages of a landed folder."""
    pin_zone(spark)
    return read_table(spark, tables_dir, "feed_pages")


def enriched_flights(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Enriched flights computed from the landed raw polls."""
    return enrich_flights(raw_flights(spark, tables_dir), DEFAULT_RULES, carry)


def curated_flights(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Curated flights computed from the landed raw polls."""
    return curate_flights(enriched_flights(spark, tables_dir, carry), DEFAULT_RULES, carry)


def row_rule_flights(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Enriched flights with the row-local curated columns (traffic time and hour,
    delay, event time, punctuality) but without the congestion counts.

    Reports that do not read congestion use this and skip the extra pass and
    join that the congestion counts need; the values they read are the curated ones.
    """
    return with_row_rules(enriched_flights(spark, tables_dir, carry))


def latest_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated values of each flight's newest raw version (congestion counts left out)."""
    return V.latest_polls(row_rule_flights(spark, tables_dir, CARRY))


def fresh_lake(spark: SparkSession, name: str) -> Lakehouse:
    """A new lakehouse (databases tagged with a random suffix) for one run of a job."""
    tag = uuid.uuid4().hex[:10]
    lake = Lakehouse.fresh(run_location(spark, name), tag)
    lake.ensure_namespaces(spark)
    return lake


def _keyed(df: DataFrame, *cols) -> DataFrame:
    return df.select("id", "lastUpdatedAt", *cols)


# ---------------------------------------------------------------- raw flight rules

def flight_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five feed timestamps of each poll as UTC minute texts, beside the raw version text."""
    raw = raw_flights(spark, tables_dir)
    return raw.select(
        "id", F.col("lastUpdatedAt").alias("raw_lastUpdatedAt"),
        *[to_minute_text(F.col(c)).alias(c) for c in
          ("lastUpdatedAt", "actualLandingTime", "estimatedLandingTime", "expectedTimeOnBelt", "scheduleDateTime")],
    )


def aircraft_type_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main and sub aircraft type codes read out of each poll's aircraft object text."""
    parts = object_text(F.col("aircraftType"), ("iataMain", "iataSub"))
    return _keyed(raw_flights(spark, tables_dir), parts["iataMain"].alias("iataMain"), parts["iataSub"].alias("iataSub"))


def _states() -> F.Column:
    return S.raw_states(F.col("publicFlightState"))


def state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known flight state codes of each poll, in listing order."""
    return _keyed(raw_flights(spark, tables_dir), S.state_codes(_states()).alias("PublicFlightStates_abbrev"))


def state_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable labels of each poll's known flight states."""
    return _keyed(raw_flights(spark, tables_dir), S.state_labels(_states()).alias("PublicFlightStates_exp"))


def baggage_belt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baggage belt text ("Belt 4, 5") of each poll."""
    return _keyed(raw_flights(spark, tables_dir), R.baggage_belt(F.col("baggageClaim")).alias("baggageClaim"))


def eu_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EU / Schengen description of each poll's route."""
    return _keyed(raw_flights(spark, tables_dir), R.eu_status(F.col("route")).alias("IsIn_EU"))


def visa_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each poll's route needs a visa."""
    return _keyed(raw_flights(spark, tables_dir), R.visa_required(F.col("route")).alias("Visa_Required"))


def route_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered stops of each poll's route."""
    return _keyed(raw_flights(spark, tables_dir), R.route_stops(F.col("route")).alias("stops"))


def route_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops of each poll joined into an arrow path."""
    return _keyed(raw_flights(spark, tables_dir), R.route_path(R.route_stops(F.col("route"))).alias("route_path"))


def is_departing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each poll looks outbound (direction or a departing state)."""
    return _keyed(raw_flights(spark, tables_dir), S.is_departing(F.col("flightDirection"), _states()).alias("is_departing"))


def is_arriving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each poll looks inbound (direction or an arrival state)."""
    return _keyed(raw_flights(spark, tables_dir), S.is_arriving(F.col("flightDirection"), _states()).alias("is_arriving"))


def directed_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route of each poll with the hub placed at its start or end."""
    path = R.route_path(R.route_stops(F.col("route")))
    return _keyed(raw_flights(spark, tables_dir),
                  R.directed_route(F.col("flightDirection"), _states(), path).alias("destination_route"))


def schedule_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled local time of each poll shortened to hours and minutes."""
    return _keyed(raw_flights(spark, tables_dir), schedule_time_rule(F.col("scheduleTime")).alias("scheduleTime"))


def flights_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 27-column enriched flights table over all raw polls."""
    return enriched_flights(spark, tables_dir)


# ---------------------------------------------------------------- curated flight rules

def traffic_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time each poll occupies the airport: landing times for arrivals, the schedule otherwise."""
    return _keyed(row_rule_flights(spark, tables_dir), "traffic_time")


def traffic_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour of each poll's traffic time."""
    return _keyed(row_rule_flights(spark, tables_dir), "traffic_hour")


def flight_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best known event time of each poll, whatever its direction."""
    return _keyed(row_rule_flights(spark, tables_dir), "flight_event_time")


def delay_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole minutes from schedule to event time of each poll."""
    return _keyed(row_rule_flights(spark, tables_dir), "delay_minutes")


def punctuality_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality class of each poll."""
    return _keyed(row_rule_flights(spark, tables_dir), "flight_punctuality_status")


def airport_hour_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls sharing each poll's schedule date and traffic hour."""
    return curated_flights(spark, tables_dir).select("id", "scheduleDate", "traffic_hour", "no_flights_in_airport")


def terminal_hour_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls sharing each poll's schedule date, traffic hour and terminal."""
    return curated_flights(spark, tables_dir).select(
        "id", "scheduleDate", "traffic_hour", "terminal", "no_flights_in_terminal")


def congestion_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each poll's airport hour relative to the busiest hour of its date."""
    return curated_flights(spark, tables_dir).select("id", "scheduleDate", "traffic_hour", "congestion_index")


def flights_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 35-column curated flights table over all raw polls."""
    return curated_flights(spark, tables_dir)


def curated_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the curated flights as CSV files; returns the rows read back from them."""
    curated = curated_flights(spark, tables_dir)
    path = run_location(spark, "curated-csv")
    write_csv(curated, path)
    return read_csv(spark, path, curated.schema)


# ---------------------------------------------------------------- destinations

def _raw_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "destinations").select("country", "iata", "publicName")


def destination_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed Dutch and English names of each raw destination."""
    parts = D.name_parts(F.col("publicName"))
    return _raw_destinations(spark, tables_dir).select(
        "iata", "publicName", D.dutch_name(parts).alias("publicName_dutch"),
        D.english_name(parts).alias("publicName_english"))


def country_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed and repaired country name of each raw destination."""
    return _raw_destinations(spark, tables_dir).select(
        "country", D.country_normalize(F.col("country")).alias("country_clean"))


def iata_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, upper-cased airport code of each raw destination."""
    return _raw_destinations(spark, tables_dir).select("iata", D.iata_normalize(F.col("iata")).alias("iata_clean"))


def destinations_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 4-column enriched destinations table."""
    return enrich_destinations(_raw_destinations(spark, tables_dir))


# ---------------------------------------------------------------- dimensions and joins

def _dims(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "airlines"), read_table(spark, tables_dir, "aircraft_types"),
            read_table(spark, tables_dir, "destinations"))


def flight_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline name, aircraft description and destination attributes of every curated poll."""
    joined = DIM.star_join(enriched_flights(spark, tables_dir, (LAST_STOP,)), *_dims(spark, tables_dir))
    return joined.select("id", "lastUpdatedAt", "airline_name", "aircraft_description",
                         "destination_country", "destination_english")


def dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys whose repeated polls disagree, to review before joining."""
    return DIM.dimension_conflicts(*_dims(spark, tables_dir))


def unmatched_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated polls and flights whose airline, aircraft type or destination is unknown."""
    return DIM.unmatched_references(enriched_flights(spark, tables_dir, (LAST_STOP,)), *_dims(spark, tables_dir))


# ---------------------------------------------------------------- history

def poll_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies per flight version; the deduplicated history is written to the raw layer."""
    raw = raw_flights(spark, tables_dir)
    lake = fresh_lake(spark, "poll-dedup")
    history = V.dedupe_history(raw)
    overwrite_table(spark, TB.by_day(history), lake.table("raw", "flights_deduplicated"), TB.FLIGHT_PARTITIONS)
    return spark.table(lake.table("raw", "flights_deduplicated")).select("id", "lastUpdatedAt", "copies")


def latest_flight_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest poll of each flight with its poll and version counts."""
    return V.latest_flight_state(raw_flights(spark, tables_dir))


def state_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often flights move from one state code set to the next between versions."""
    return V.state_transitions(raw_flights(spark, tables_dir))


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions published more than a day after their schedule, which a refresh must absorb."""
    return V.late_corrections(raw_flights(spark, tables_dir))


def estimate_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-estimate error by whole hours before the actual landing."""
    return V.estimate_accuracy(raw_flights(spark, tables_dir))


def distinct_flights_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls and approximate distinct flights per schedule date."""
    return INS.distinct_flights_approx(raw_flights(spark, tables_dir))


def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of raw flights; written to the insights layer."""
    lake = fresh_lake(spark, "quality-profile")
    overwrite_table(spark, profile_columns(raw_flights(spark, tables_dir)), lake.table("insights", "flights_quality"))
    return spark.table(lake.table("insights", "flights_quality"))


# ---------------------------------------------------------------- reports

def punctuality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean delay per class; written to the insights layer."""
    lake = fresh_lake(spark, "punctuality-summary")
    overwrite_table(spark, INS.punctuality_summary(row_rule_flights(spark, tables_dir)),
                    lake.table("insights", MOD.SUMMARY))
    return spark.table(lake.table("insights", MOD.SUMMARY))


def weekday_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality classes per weekday, to find the best and worst day to fly."""
    return INS.weekday_punctuality(row_rule_flights(spark, tables_dir))


def hourly_congestion_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion per schedule date, traffic hour and terminal, for dashboards."""
    return INS.hourly_congestion_profile(row_rule_flights(spark, tables_dir))


def delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile delay per airline."""
    return INS.delay_quantiles_approx(row_rule_flights(spark, tables_dir))


def daily_operations_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, departures, cancellations and delays per schedule date (newest polls)."""
    return INS.daily_operations_summary(latest_curated(spark, tables_dir))


def airline_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality per airline over newest polls, with the airline name."""
    names = DIM.airline_names(read_table(spark, tables_dir, "airlines"))
    return INS.airline_punctuality(latest_curated(spark, tables_dir), names)


def destination_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality per origin or destination airport over newest polls, with its country."""
    attrs = DIM.destination_attributes(read_table(spark, tables_dir, "destinations"))
    return INS.destination_punctuality(latest_curated(spark, tables_dir), attrs)


def hourly_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delayed arrivals per traffic hour over newest polls."""
    return INS.hourly_delay_profile(latest_curated(spark, tables_dir))


def terminal_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality per terminal over newest polls."""
    return INS.terminal_punctuality(latest_curated(spark, tables_dir))


def belt_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving flights per baggage belt, schedule date and traffic hour (newest polls)."""
    return INS.belt_hourly_load(latest_curated(spark, tables_dir))


def delay_by_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay share of arrivals per congestion band."""
    return INS.delay_by_congestion(curated_flights(spark, tables_dir))


# ---------------------------------------------------------------- model

def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.label_flights(curated_flights(spark, tables_dir))


def _labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and eligibility only need row-local columns."""
    return M.label_flights(row_rule_flights(spark, tables_dir))


def _eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.training_rows(_labelled(spark, tables_dir))


def delay_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay label (1.0 Late or Delayed, else 0.0) of every curated poll."""
    return _keyed(_labelled_rows(spark, tables_dir), "flight_punctuality_status", M.LABEL)


def training_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated polls that may train the delay model."""
    return _keyed(M.training_rows(_labelled_rows(spark, tables_dir)), "delay_minutes", "flight_punctuality_status",
                  M.LABEL)


def holdout_hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test side of each eligible poll by a hash of its flight id."""
    return _keyed(M.with_hash_split(M.training_rows(_labelled_rows(spark, tables_dir))), "split")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test side of each eligible poll from one seeded draw."""
    return _keyed(M.with_random_split(M.training_rows(_labelled_rows(spark, tables_dir))), "split")


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency index of each categorical feature value in the training rows."""
    train, _ = M.hash_split(M.training_rows(_labelled_rows(spark, tables_dir)))
    return M.category_index(train)


def feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-feature vector of each eligible poll."""
    eligible = _eligible(spark, tables_dir)
    train, _ = M.hash_split(eligible)
    features = Pipeline(stages=M.feature_stages()).fit(train)
    return _keyed(features.transform(eligible), "features")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder once and read from there, however often they are used."""
    path = run_location(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _hash_model(spark: SparkSession, tables_dir: str, exact: bool = True):
    """The model fitted to the hash training rows of the landed flights, and the test rows."""
    model, test = _fit_hash_model(spark, _labelled(spark, tables_dir), run_location(spark, "delay-model"), exact)
    return model, test


def _fit_hash_model(spark: SparkSession, labelled: DataFrame, path: str, exact: bool = True):
    # Fitting makes several passes and scoring one more; the model's columns are stored once for this call.
    ensure_checkpoint_dir(spark)
    eligible = M.training_rows(labelled).select("id", "lastUpdatedAt", M.LABEL, *M.NUMERIC_FEATURES, *M.CATEGORICAL_FEATURES).checkpoint()
    train, test = M.hash_split(eligible)
    return M.store_model(M.fit_delay_model(M.finite_features(train), exact=exact), path), test


def _coefficient_frame(spark: SparkSession, model, rows: DataFrame) -> DataFrame:
    return spark.createDataFrame(M.coefficients(model, rows), "term string, coefficient double")


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of the delay model fitted to a tight optimum."""
    model, test = _hash_model(spark, tables_dir)
    return _coefficient_frame(spark, model, test)


def fit_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the full pipeline on the hash training split with default settings and save it;
    returns the saved model's intercept and coefficients."""
    model, test = _hash_model(spark, tables_dir, exact=False)
    return _coefficient_frame(spark, model, test)


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, delay probability and predicted class of each test poll."""
    model, test = _hash_model(spark, tables_dir)
    scored = M.score(model, test)
    return scored.select("id", "lastUpdatedAt", M.LABEL, *M.score_columns(scored))


def score_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every labelled curated row; the 44-column table is written to the insights layer."""
    # Cleaned once; counting, fitting and scoring read the stored rows.
    flights = _stored(row_rule_flights(spark, tables_dir), "cleaned-flights")
    labelled = M.label_flights(with_congestion(flights, flights).select(*CURATED_FLIGHT_COLUMNS))
    model, _ = _fit_hash_model(spark, labelled, run_location(spark, "delay-model"))
    lake = fresh_lake(spark, "score-all")
    overwrite_table(spark, M.score(model, labelled), lake.table("insights", MOD.PREDICTIONS))
    stored = spark.table(lake.table("insights", MOD.PREDICTIONS))
    return stored.select("id", "lastUpdatedAt", M.LABEL, *M.score_columns(stored))


def _baseline_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, test = M.hash_split(_eligible(spark, tables_dir))
    # The ROC area needs several passes over these few columns.
    ensure_checkpoint_dir(spark)
    return M.stand_in_scores(test).select(M.LABEL, "score", "prediction").checkpoint()


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the congestion baseline on the hash test rows."""
    return M.confusion_counts(_baseline_test_rows(spark, tables_dir))


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the congestion baseline on the hash test rows."""
    return M.accuracy_from_counts(confusion_counts(spark, tables_dir)).select("model_accuracy")


def _auc_frame(spark: SparkSession, auc: float | None) -> DataFrame:
    return spark.createDataFrame([(auc,)], T.StructType([T.StructField("ML_auc", T.DoubleType())]))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of the congestion baseline score on the hash test rows."""
    return _auc_frame(spark, M.roc_auc(_baseline_test_rows(spark, tables_dir), "score", num_bins=0))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the baseline score from at most 1,000 score bins."""
    return _auc_frame(spark, M.roc_auc(_baseline_test_rows(spark, tables_dir), "score", num_bins=1000))


def metrics_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline metrics row, written as the insights metrics table."""
    test = _baseline_test_rows(spark, tables_dir)
    auc = M.roc_auc(test, "score", num_bins=0)
    counts = M.accuracy_from_counts(M.confusion_counts(test))
    metrics = counts.select("model_accuracy", F.lit(auc).cast("double").alias("ML_auc"),
                            "true_positive", "true_negative", "false_positive", "false_negative")
    lake = fresh_lake(spark, "metrics-row")
    overwrite_table(spark, metrics, lake.table("insights", MOD.METRICS))
    return spark.table(lake.table("insights", MOD.METRICS))


def delay_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate and publish the delay model; returns the metrics row."""
    lake = fresh_lake(spark, "delay-model")
    overwrite_table(spark, curated_flights(spark, tables_dir), lake.table("curated", "flights_curated"))
    return MOD.delay_model_training(spark, lake)


def predict_new_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the delay model on the flight history and save it; then load it to score flight records of landed pages.

    The new records' congestion counts cover the history and the new records together.
    """
    lake = fresh_lake(spark, "new-flights")
    # Only what the model and the congestion counts read, so each record is cleaned once.
    used = ("id", "scheduleDate", "traffic_hour", *M.CATEGORICAL_FEATURES)
    history = _stored(row_rule_flights(spark, tables_dir).select(*used, "lastUpdatedAt", "delay_minutes", "flight_punctuality_status"), "flight-history")
    _fit_hash_model(spark, M.label_flights(with_congestion(history, history)), MOD.model_path(lake))
    keys = ("page_uid", "position")
    records = PG.ingest_endpoint(feed_pages(spark, tables_dir), "flights")
    new = _stored(with_row_rules(enrich_flights(records, DEFAULT_RULES, keys)).select(*keys, *used), "new-flights")
    counted = history.select(*CONGESTION_KEYS).unionByName(new.select(*CONGESTION_KEYS))
    return MOD.predict_flights(spark, lake, with_congestion(new, counted), keys)


# ---------------------------------------------------------------- landed pages

def envelope_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every usable landed page as JSON text."""
    return PG.envelope_unwrap(feed_pages(spark, tables_dir))


def ingest_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight records of landed pages bound to the raw flights schema."""
    return PG.ingest_endpoint(feed_pages(spark, tables_dir), "flights")


def ingest_aircraft_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft type records of landed pages bound to their raw schema."""
    return PG.ingest_endpoint(feed_pages(spark, tables_dir), "aircrafttypes")


def ingest_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline records of landed pages bound to their raw schema."""
    return PG.ingest_endpoint(feed_pages(spark, tables_dir), "airlines")


def ingest_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination records of landed pages bound to their raw schema."""
    return PG.ingest_endpoint(feed_pages(spark, tables_dir), "destinations")


def page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that gave no records; written to the raw layer's quarantine table."""
    lake = fresh_lake(spark, "page-quarantine")
    overwrite_table(spark, PG.page_quarantine(feed_pages(spark, tables_dir)), lake.table("raw", ING.QUARANTINE))
    return spark.table(lake.table("raw", ING.QUARANTINE))


def record_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field type violations of flight records; written beside the quarantine table."""
    lake = fresh_lake(spark, "record-violations")
    overwrite_table(spark, PG.record_type_violations(feed_pages(spark, tables_dir)),
                    lake.table("raw", "record_type_violations"))
    return spark.table(lake.table("raw", "record_type_violations"))


def duplicate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages landed more than once with identical content."""
    return PG.duplicate_pages(feed_pages(spark, tables_dir))


# ---------------------------------------------------------------- jobs

def raw_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the records of landed pages to a fresh raw layer; returns per-endpoint counts."""
    return ING.raw_ingestion(spark, feed_pages(spark, tables_dir), fresh_lake(spark, "raw-ingestion"))


def raw_to_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the enriched layer from the landed raw tables; returns table row counts."""
    pin_zone(spark)
    lake = fresh_lake(spark, "raw-to-enriched")
    ING.backfill_raw_tables(spark, tables_dir, lake)
    return REF.raw_to_enriched(spark, lake)


def enriched_to_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the enriched and then the curated layer; returns curated table row counts."""
    pin_zone(spark)
    lake = fresh_lake(spark, "enriched-to-curated")
    ING.backfill_raw_tables(spark, tables_dir, lake)
    REF.raw_to_enriched(spark, lake)
    return REF.enriched_to_curated(spark, lake)


def promote_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the dimensions forward through the layers; returns the curated airlines."""
    lake = fresh_lake(spark, "promote-dimensions")
    ING.backfill_raw_tables(spark, tables_dir, lake, ("aircraft_types", "airlines", "destinations"))
    destinations = spark.table(lake.table("raw", "destinations"))
    overwrite_table(spark, enrich_destinations(destinations), lake.table("enriched", "destinations_enriched"))
    return REF.promote_dimensions(spark, lake)


def append_evolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append flight records of landed pages, bound with the extra ``gate`` field the
    feed started sending, to a raw flights table that predates it."""
    pin_zone(spark)
    lake = fresh_lake(spark, "append-evolve")
    ING.backfill_raw_tables(spark, tables_dir, lake, ("flights",))
    schema = T.StructType(FLIGHTS_SCHEMA.fields + [T.StructField("gate", T.StringType())])
    records = PG.page_records(feed_pages(spark, tables_dir).filter(F.col("endpoint") == "flights"))
    batch = PG.bind_records(records, schema).drop("page_uid", "position")
    TB.append_evolve(spark, TB.by_day(batch), lake.table("raw", "flights"))
    return spark.table(lake.table("raw", "flights")).select("id", "lastUpdatedAt", "gate")


def _curated_lake(spark: SparkSession, tables_dir: str, name: str) -> Lakehouse:
    """A fresh lakehouse whose raw, enriched and curated flights hold the landed flights."""
    pin_zone(spark)
    lake = fresh_lake(spark, name)
    ING.backfill_raw_tables(spark, tables_dir, lake, ("flights",))
    REF.rebuild_enriched_flights(spark, lake)
    REF.rebuild_curated_flights(spark, lake)
    return lake


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the curated flights for the dates touched by flight records of landed pages."""
    lake = _curated_lake(spark, tables_dir, "incremental-refresh")
    batch = PG.ingest_endpoint(feed_pages(spark, tables_dir), "flights")
    return INC.incremental_refresh(spark, lake, batch)


def latest_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge flight records of landed pages into the latest state built from the raw history."""
    pin_zone(spark)
    lake = fresh_lake(spark, "latest-state")
    history = V.latest_flight_state(raw_flights(spark, tables_dir)).select(
        "id", "lastUpdatedAt", F.lit("history").alias("source"))
    INC.write_latest_state(spark, lake, history)
    batch = PG.ingest_endpoint(feed_pages(spark, tables_dir), "flights")
    return INC.latest_state_upsert(spark, lake, batch)


#: The page table, be it one file or a folder of files.
PAGES_TABLE = "feed_pages*.parquet"


def streaming_page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the page ingestion streams to completion; returns the committed raw flight rows."""
    layout = STREAM.StreamLayout(run_location(spark, "page-stream"))
    STREAM.run_to_completion(STREAM.start_page_ingest(spark, f"{tables_dir}/{PAGES_TABLE}", layout))
    return STREAM.read_sink(spark, layout, "raw_flights").select("page_uid", "position", *RAW_COLUMNS)


def streaming_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the enrichment stream to completion; returns the committed enriched rows."""
    layout = STREAM.StreamLayout(run_location(spark, "enrich-stream"))
    STREAM.run_to_completion([STREAM.start_enrichment(spark, f"{tables_dir}/{PAGES_TABLE}", layout)])
    return STREAM.read_sink(spark, layout, "enriched_flights").select(*ENRICHED_FLIGHT_COLUMNS)


def late_flight_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the watch for late flights over all landed pages; returns its alerts."""
    layout = STREAM.StreamLayout(run_location(spark, "late-flights"))
    return ALERT.watch_late_flights(spark, f"{tables_dir}/{PAGES_TABLE}", layout, fresh_lake(spark, "late-flights"))
