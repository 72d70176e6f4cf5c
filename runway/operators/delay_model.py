"""Flight-delay classifier: labels, training rows, splits, features, fit, scoring
and holdout metrics, on MLlib.

The model is a logistic regression on eight features: traffic hour, airport
and terminal poll counts, congestion index, and the frequency indexes of
airline, direction, terminal and service type (entered as plain numbers).
NULL features become NaN; rows with a NaN feature score NaN with prediction 0.
Departures never get a landing time, so their delay is 0 and they are always
labelled on time; model quality figures should be read with that in mind.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.config import DEFAULT_RULES, FeedRules
from runway.functions.holdout import is_test_row
from runway.functions.punctuality import delay_label

NUMERIC_FEATURES = ("traffic_hour", "no_flights_in_airport", "no_flights_in_terminal", "congestion_index")
CATEGORICAL_FEATURES = ("airlineCode", "flightDirection", "terminal", "serviceType")
INDEX_COLUMNS = tuple(f"{c}_idx" for c in CATEGORICAL_FEATURES)
FEATURE_NAMES = NUMERIC_FEATURES + INDEX_COLUMNS
LABEL = "is_delayed"
MARGIN = "curatedPrediction"


def label_flights(curated: DataFrame) -> DataFrame:
    """Curated rows with ``is_delayed`` (1.0 for Late or Delayed, else 0.0)."""
    return curated.withColumn(LABEL, delay_label(F.col("flight_punctuality_status")))


def training_rows(labelled: DataFrame) -> DataFrame:
    """Rows with a known delay whose class is neither Cancelled nor Diverted."""
    status = F.col("flight_punctuality_status")
    return labelled.filter(
        F.col("delay_minutes").isNotNull() & ~F.coalesce(status.isin("Cancelled", "Diverted"), F.lit(False))
    )


def with_hash_split(eligible: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Add ``split`` (train or test) from a hash of the flight id; stable under repartitioning."""
    return eligible.withColumn("split", F.when(is_test_row(F.col("id"), rules), F.lit("test")).otherwise(F.lit("train")))


def hash_split(eligible: DataFrame, rules: FeedRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """(train, test) by the hash of the flight id."""
    marked = with_hash_split(eligible, rules)
    return (marked.filter(F.col("split") == "train").drop("split"),
            marked.filter(F.col("split") == "test").drop("split"))


def random_split(eligible: DataFrame, rules: FeedRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Seeded 80/20 ``randomSplit``; each row lands in exactly one part."""
    train, test = eligible.randomSplit(list(rules.split_weights), seed=rules.split_seed)
    return train, test


def with_random_split(eligible: DataFrame, rules: FeedRules = DEFAULT_RULES) -> DataFrame:
    """Add ``split`` from one seeded uniform draw per row (train below the first weight).

    A single pass over the rows: each row lands in exactly one part. Like
    ``randomSplit``, the draw of a given row depends on partitioning.
    """
    draw = F.rand(rules.split_seed)
    return eligible.withColumn(
        "split", F.when(draw < F.lit(rules.split_weights[0] / sum(rules.split_weights)), F.lit("train"))
        .otherwise(F.lit("test"))
    )


def category_index(train: DataFrame) -> DataFrame:
    """Frequency index of each categorical feature value in the training rows.

    Values are counted as text; index 0 is the most frequent, ties by ascending
    text. NULL and unseen values take the number of seen values (not listed).
    """
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in CATEGORICAL_FEATURES
    ])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("column").orderBy(F.col("_n").desc(), F.col("value").asc())
    return counts.select("column", "value", (F.row_number().over(order) - 1).cast("double").alias("idx"))


def feature_stages(rules: FeedRules = DEFAULT_RULES) -> list:
    """Indexers (one multi-column StringIndexer), optionally one-hot encoders, and the assembler."""
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL_FEATURES), outputCols=list(INDEX_COLUMNS),
        handleInvalid="keep", stringOrderType="frequencyDesc",
    )
    if not rules.one_hot_categories:
        assembler = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="features", handleInvalid="keep")
        return [indexer, assembler]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=list(INDEX_COLUMNS), outputCols=encoded, handleInvalid="keep", dropLast=True)
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES) + encoded, outputCol="features", handleInvalid="keep")
    return [indexer, encoder, assembler]


def classifier(exact: bool = False) -> LogisticRegression:
    """Unregularised logistic regression; ``exact`` iterates to a tight optimum."""
    lr = LogisticRegression(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction",
        probabilityCol="probability", rawPredictionCol=MARGIN,
    )
    if exact:
        lr = lr.setMaxIter(1000).setTol(1e-12)
    return lr


def fit_delay_model(train: DataFrame, exact: bool = False, rules: FeedRules = DEFAULT_RULES) -> PipelineModel:
    """Fit indexers, assembler and classifier together on the training rows only."""
    return Pipeline(stages=feature_stages(rules) + [classifier(exact)]).fit(train)


def store_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline with its category indexes and load it again.

    The loaded model scores as the fitted one does and needs nothing of the
    session that fitted it.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def assemble_features(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply only the fitted indexers and assembler."""
    out = df
    for stage in model.stages[:-1]:
        out = stage.transform(out)
    return out


def finite_features(df: DataFrame) -> DataFrame:
    """Rows whose eight features are all present (no NaN after assembly)."""
    cond = F.lit(True)
    for c in NUMERIC_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def feature_slot_names(model: PipelineModel, rows: DataFrame) -> list[str]:
    """Names of the feature vector's slots, from the assembler's attribute metadata.

    ``rows`` only lends its schema; no data is read.
    """
    meta = assemble_features(model, rows.limit(0)).schema["features"].metadata.get("ml_attr", {})
    slots = [a for group in meta.get("attrs", {}).values() for a in group]
    return [a["name"] for a in sorted(slots, key=lambda a: a["idx"])]


def coefficients(model: PipelineModel, rows: DataFrame) -> list[tuple[str, float]]:
    """Intercept then one coefficient per feature slot, on the original feature scale."""
    lr = model.stages[-1]
    names = feature_slot_names(model, rows)
    return [("intercept", float(lr.intercept))] + list(zip(names, map(float, lr.coefficients.toArray())))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Transform with the fitted pipeline (indexes, features, margin vector, probability, prediction)."""
    return model.transform(df)


def score_columns(scored: DataFrame) -> list[Column]:
    """Margin and delay probability as plain doubles."""
    return [
        vector_to_array(F.col(MARGIN))[1].alias(MARGIN),
        vector_to_array(F.col("probability"))[1].alias("probability"),
        F.col("prediction"),
    ]


def stand_in_scores(df: DataFrame) -> DataFrame:
    """A fixed scoring rule for checking the metric code without a fit.

    score = congestion index for direction exactly A, else 0.0; prediction = score > 0.5.
    """
    score_col = F.when(F.col("flightDirection") == F.lit("A"), F.col("congestion_index").cast("double")) \
        .otherwise(F.lit(0.0))
    return df.withColumn("score", score_col).withColumn(
        "prediction", F.when(F.col("score") > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    )


def confusion_counts(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """True/false positives and negatives in one aggregation."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 1.0) & (p == 1.0)).alias("true_positive"),
        F.count_if((y == 0.0) & (p == 0.0)).alias("true_negative"),
        F.count_if((y == 0.0) & (p == 1.0)).alias("false_positive"),
        F.count_if((y == 1.0) & (p == 0.0)).alias("false_negative"),
    )


def accuracy_from_counts(counts: DataFrame) -> DataFrame:
    """Add model_accuracy = (TP + TN) / all, NULL without rows."""
    total = F.col("true_positive") + F.col("true_negative") + F.col("false_positive") + F.col("false_negative")
    return counts.withColumn(
        "model_accuracy",
        F.when(total > 0, (F.col("true_positive") + F.col("true_negative")) / total),
    )


def roc_auc(scored: DataFrame, score_col: str, label: str = LABEL, num_bins: int = 0) -> float | None:
    """Area under the ROC curve; tied scores count one half.

    ``num_bins=0`` is exact; otherwise scores are grouped into at most that many
    bins of about equal row counts, as the default evaluator does. The sort
    runs distributed inside MLlib and only the area returns. None when either
    class is absent.
    """
    classes = scored.agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")
    ).first()
    if not classes["pos"] or not classes["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label, metricName="areaUnderROC", numBins=num_bins
    )
    return float(evaluator.evaluate(scored.select(score_col, label)))
