"""Delay model: indexes, coefficients, ROC area and confusion counts."""

import numpy as np
from pyspark.sql import functions as F

from runway.operators import delay_model as M
from runway.plans import reports


def test_category_index_orders_by_count_then_text(spark):
    rows = [(10, "A", 1, "J"), (9, "A", 1, "J"), (2, "D", None, "C"), (2, "D", 2, None)]
    train = spark.createDataFrame(rows, "airlineCode int, flightDirection string, terminal int, serviceType string")
    idx = {(r["column"], r["value"]): r["idx"] for r in M.category_index(train).collect()}
    assert idx[("airlineCode", "2")] == 0.0 and idx[("airlineCode", "10")] == 1.0 and idx[("airlineCode", "9")] == 2.0
    assert ("terminal", None) not in idx and idx[("terminal", "1")] == 0.0
    labelled = train.withColumns({"traffic_hour": F.lit(1), "no_flights_in_airport": F.lit(1),
                                  "no_flights_in_terminal": F.lit(1), "congestion_index": F.lit(1.0),
                                  "is_delayed": F.lit(0.0)})
    from pyspark.ml import Pipeline
    fitted = Pipeline(stages=M.feature_stages()).fit(labelled)
    got = [r["airlineCode_idx"] for r in fitted.transform(labelled).collect()]
    assert got == [1.0, 2.0, 0.0, 0.0]
    nulls = fitted.transform(labelled.filter(F.col("terminal").isNull())).first()
    assert nulls["terminal_idx"] == 2.0


def test_roc_auc_exact_and_counts(spark):
    rows = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.3, 0.0)]
    df = spark.createDataFrame(rows, "score double, is_delayed double").withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
    assert M.roc_auc(df, "score", num_bins=0) == 0.875
    c = M.accuracy_from_counts(M.confusion_counts(df)).first()
    assert (c["true_positive"], c["true_negative"], c["false_positive"], c["false_negative"]) == (2, 1, 1, 0)
    assert c["model_accuracy"] == 0.75
    assert M.roc_auc(df.filter("is_delayed = 1.0"), "score") is None


def test_roc_auc_matches_pair_count(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    _, test = M.hash_split(M.training_rows(M.label_flights(reports.curated_flights(spark, folder))))
    scored = M.stand_in_scores(test).select("score", "is_delayed").collect()
    pos = np.array([r[0] for r in scored if r[1] == 1.0])
    neg = np.array([r[0] for r in scored if r[1] == 0.0])
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert abs(reports.roc_auc(spark, folder).first()["ML_auc"] - brute) < 1e-9
    binned = reports.roc_auc_binned(spark, folder).first()["ML_auc"]
    assert abs(binned - brute) < 0.01


def newton_logit(x, y, iters=50):
    """Unregularised logistic regression by Newton's method, an independent check."""
    X = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ w))
        grad = X.T @ (y - p)
        hess = X.T @ (X * (p * (1 - p))[:, None])
        w += np.linalg.solve(hess, grad)
    return w


def test_coefficients_match_newton(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    eligible = M.training_rows(M.label_flights(reports.curated_flights(spark, folder)))
    train, _ = M.hash_split(eligible)
    model = M.fit_delay_model(M.finite_features(train), exact=True)
    feats = M.assemble_features(model, M.finite_features(train)).select("features", "is_delayed").collect()
    x = np.array([r[0].toArray() for r in feats])
    y = np.array([r[1] for r in feats])
    ref = newton_logit(x, y)
    terms = M.coefficients(model, train)
    assert [t for t, _ in terms] == ["intercept", *M.FEATURE_NAMES]
    got = np.array([c for _, c in terms])
    assert np.allclose(got, ref, rtol=1e-3, atol=1e-6), (got, ref)


def test_confusion_counts_sum_to_test_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    c = reports.confusion_counts(spark, folder).first()
    _, test = M.hash_split(M.training_rows(M.label_flights(reports.curated_flights(spark, folder))))
    assert sum(c) == test.count()


def test_random_split_keeps_every_row_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    split = reports.train_test_split(spark, folder)
    eligible = M.training_rows(M.label_flights(reports.curated_flights(spark, folder)))
    total = eligible.count()
    assert split.count() == total
    test_share = split.filter("split = 'test'").count() / total
    assert abs(test_share - 0.2) <= (0.01 if total >= 10_000 else 0.03)


def test_one_hot_option_names_every_level(spark, data_dir):
    from runway.config import FeedRules
    folder = f"{data_dir}/sf0.001"
    train, test = M.hash_split(M.training_rows(M.label_flights(reports.curated_flights(spark, folder))))
    rules = FeedRules(one_hot_categories=True)
    model = M.fit_delay_model(M.finite_features(train), rules=rules)
    terms = [t for t, _ in M.coefficients(model, train)]
    assert terms[:5] == ["intercept", *M.NUMERIC_FEATURES]
    assert any(t.startswith("flightDirection_vec_") for t in terms)
    assert len(terms) == 1 + model.stages[-1].numFeatures
    scored = M.score(model, test)
    assert scored.count() == test.count()
