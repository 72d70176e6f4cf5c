"""Curated flights -> predictions, holdout metrics and the punctuality summary."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.operators import delay_model as M
from runway.operators.insights import punctuality_summary
from runway.schemas import CURATED_FLIGHT_COLUMNS
from runway.session import ensure_checkpoint_dir, pin_zone
from runway.sources.tables import Lakehouse, overwrite_table

PREDICTIONS = "flight_delay_predictions"
NEW_PREDICTIONS = "new_flight_predictions"
METRICS = "flight_ml_metrics"
SUMMARY = "flight_eda_summary"


def model_path(lake: Lakehouse) -> str:
    """Folder of the lakehouse's saved delay model."""
    return f"{lake.root}/models/flight_delay"


def predict_flights(spark: SparkSession, lake: Lakehouse, curated: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Score curated rows with the saved model, fitting nothing, and write the predictions; returns them.

    ``keys`` are columns of ``curated`` that tell its rows apart. Every row is
    scored; one with a missing feature gets probability NaN and prediction 0.
    """
    pin_zone(spark)
    lake.ensure_namespaces(spark)
    scored = M.score(PipelineModel.load(model_path(lake)), curated)
    _, probability, prediction = M.score_columns(scored)
    overwrite_table(spark, scored.select(*keys, "id", probability, prediction), lake.table("insights", NEW_PREDICTIONS))
    return spark.table(lake.table("insights", NEW_PREDICTIONS))


def delay_model_training(spark: SparkSession, lake: Lakehouse, rules: FeedRules = DEFAULT_RULES,
                         split: str = "random") -> DataFrame:
    """Label the curated flights, split 80/20, fit on the training part, evaluate on
    the test part, score every labelled row, and publish three insight tables.

    The fitted model is saved beside them (``model_path``) for ``predict_flights``.

    ``split`` is ``random`` (seeded ``randomSplit``) or ``hash`` (by flight id,
    keeping one flight's polls together). Returns the one-row metrics table.
    """
    pin_zone(spark, rules.zone)
    lake.ensure_namespaces(spark)
    ensure_checkpoint_dir(spark)
    labelled = M.label_flights(spark.table(lake.table("curated", "flights_curated")).select(*CURATED_FLIGHT_COLUMNS))
    # Fitting and evaluation read these columns several times; a random split also needs them to stay as they are.
    narrow = labelled.select("id", "delay_minutes", "flight_punctuality_status", M.LABEL, *M.NUMERIC_FEATURES, *M.CATEGORICAL_FEATURES).checkpoint()
    eligible = M.training_rows(narrow)
    train, test = (M.hash_split if split == "hash" else M.random_split)(eligible, rules)
    model = M.store_model(M.fit_delay_model(train, rules=rules), model_path(lake))

    scored = M.score(model, test).select(M.LABEL, "prediction", M.MARGIN).checkpoint()
    counts = M.accuracy_from_counts(M.confusion_counts(scored))
    auc = M.roc_auc(scored.select(M.LABEL, M.MARGIN), M.MARGIN, num_bins=1000)
    metrics = counts.select(
        "model_accuracy", F.lit(auc).cast("double").alias("ML_auc"),
        "true_positive", "true_negative", "false_positive", "false_negative",
    )
    overwrite_table(spark, metrics, lake.table("insights", METRICS))

    overwrite_table(spark, M.score(model, labelled), lake.table("insights", PREDICTIONS))
    overwrite_table(spark, punctuality_summary(labelled), lake.table("insights", SUMMARY))
    return spark.table(lake.table("insights", METRICS))
