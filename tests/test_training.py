"""Trained candidates: better than the majority class, logistic close to the exact fit, winner saved whole."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from helpers import tables_dir
from hepalens.plans import model as M
from hepalens.plans import training


@pytest.fixture(scope="module")
def compared(spark):
    folder = tables_dir("sf0.01")
    return folder, {r.model: r for r in training.train_and_compare_models(spark, folder).collect()}


def _majority_share(spark, folder):
    records = M.labelled(spark.read.parquet(f"{folder}/lab_results.parquet"))
    _, test = M.split(records)
    test = test.filter(F.col("Age").isNotNull())
    share = test.agg(F.avg("label")).first()[0]
    return max(share, 1 - share)


def test_candidates_beat_the_majority_class(spark, compared):
    folder, rows = compared
    majority = _majority_share(spark, folder)
    assert set(rows) == {"RandomForest", "LogisticRegression", "DecisionTree"}
    for r in rows.values():
        assert r.test_accuracy > majority
        assert r.gap == pytest.approx(r.train_accuracy - r.test_accuracy)
        assert r.overfit == (r.gap > 0.1)
    assert rows["RandomForest"].train_accuracy >= 0.95
    assert rows["DecisionTree"].train_accuracy >= 0.95
    best = [r for r in rows.values() if r.is_best]
    assert len(best) == 1
    assert best[0].test_accuracy == max(r.test_accuracy for r in rows.values())


def test_fill_values_cover_all_training_rows(spark, monkeypatch):
    folder = tables_dir("sf0.01")
    monkeypatch.setattr(M, "fitting_rows", partial(M.fitting_rows, most=100))
    _, fitted = training._evaluate(spark, folder, [M.Candidate(0, "DecisionTree", M.decision_tree(3))])
    train, _ = M.split(M.labelled(spark.read.parquet(f"{folder}/lab_results.parquet")))
    mean = train.agg(F.avg(F.nanvl(F.col("Total_Bilirubin").cast("double"), F.lit(None)))).first()[0]
    assert fitted["DecisionTree"].stages[0].surrogateDF.first()["Total_Bilirubin"] == pytest.approx(mean)


def test_saved_winner_scores_consistently(spark, compared):
    folder, _ = compared
    model = training.saved_winner(spark, folder)
    scored = training.score_record_table(spark, folder)
    records = spark.read.parquet(f"{folder}/lab_results.parquet")
    assert scored.count() == records.filter(F.col("Age").isNotNull()).count()
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} <= {0.0, 1.0}
    bad = scored.filter(
        ((F.col("prediction") == 1.0) & (F.col("diagnosis") != "Malade du foie"))
        | ((F.col("prediction") == 0.0) & (F.col("diagnosis") != "Non malade du foie"))
    )
    assert bad.count() == 0
    again = M.score(records, model).select("record_id", "prediction")
    first = scored.select("record_id", "prediction")
    assert first.exceptAll(again).count() == 0
    labelled = scored.withColumn("label", F.when(F.col("Result") == 1, 1.0).when(F.col("Result") == 2, 0.0)).filter(
        F.col("label").isNotNull()
    )
    acc = labelled.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    share = labelled.agg(F.avg("label")).first()[0]
    assert acc > max(share, 1 - share)


def test_flag_rate_and_auc(spark, compared):
    folder, _ = compared
    rates = {r.Gender: r for r in training.heldout_cohort_flag_rate(spark, folder).collect()}
    assert set(rates) <= {"Male", "Female"}
    for r in rates.values():
        assert r.flag_rate == pytest.approx(100.0 * r.flagged_cases / r.total_cases)
    auc = training.roc_auc(spark, folder).first()
    assert auc.auc >= 0.85


def test_logistic_is_close_to_the_exact_fit(spark):
    folder = tables_dir("sf0.01")
    got = training.train_logistic(spark, folder).first()
    train, test = M.split(M.labelled(spark.read.parquet(f"{folder}/lab_results.parquet")))
    prep = M.fit_preprocessing(train)

    def arrays(df):
        rows = prep.transform(df).select(vector_to_array("features").alias("f"), "label").collect()
        x = np.array([r.f for r in rows])
        return np.hstack([np.ones((len(x), 1)), x]), np.array([r.label for r in rows])

    xtr, ytr = arrays(train)
    xte, yte = arrays(test)
    beta = np.zeros(xtr.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xtr @ beta))
        grad = xtr.T @ (ytr - p)
        hess = xtr.T @ (xtr * (p * (1 - p))[:, None])
        beta += np.linalg.solve(hess + 1e-9 * np.eye(len(beta)), grad)
    exact_train = np.mean(((xtr @ beta) > 0) == ytr)
    exact_test = np.mean(((xte @ beta) > 0) == yte)
    assert got.train_accuracy == pytest.approx(exact_train, abs=0.02)
    assert got.test_accuracy == pytest.approx(exact_test, abs=0.02)
    assert got.n_train == len(ytr) and got.n_test == len(yte)
    assert got.train_accuracy > max(ytr.mean(), 1 - ytr.mean())
    assert got.test_accuracy > max(yte.mean(), 1 - yte.mean())


def test_feature_table_is_standardized(spark):
    folder = tables_dir("sf0.001")
    features = training.prepare_training_features(spark, folder)
    rows = features.select("features").collect()
    x = np.array([r.features for r in rows])
    assert x.shape[1] == 10
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(x.std(axis=0, ddof=1), 1, atol=1e-9)
    kept = spark.read.parquet(f"{folder}/lab_results.parquet").filter(F.col("Age").isNotNull()).count()
    assert len(rows) == kept


def test_sweep_at_one_half_agrees_with_the_winner(spark, compared):
    folder, rows = compared
    best = [r for r in rows.values() if r.is_best][0]
    half = [r for r in training.threshold_sweep(spark, folder).collect() if abs(r.threshold - 0.5) < 1e-9][0]
    accuracy = (half.tp + half.tn) / (half.tp + half.fp + half.fn + half.tn)
    assert accuracy == pytest.approx(best.test_accuracy)
