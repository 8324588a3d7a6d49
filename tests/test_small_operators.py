"""Known answers for distributions, cohorts, KPIs, numbering, joins, metrics and model runs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hepalens.operators import cohorts, distributions, metrics, model_runs
from hepalens.operators.joins import join_small
from hepalens.operators.ranking import rank_sum_auc


def test_box_summary_known_answer(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "Sgpt double")
    r = distributions.box_summary(df, ["Sgpt"]).first()
    assert (r.q1, r.median, r.q3) == (2.75, 4.5, 6.25)
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers, r.n_values) == (1.0, 7.0, 1, 8)


def test_approx_quartiles_are_present_values_within_rank_error(spark):
    values = [float(v % 997) for v in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "Sgpt double")
    r = distributions.box_summary_approx(df, ["Sgpt"]).first()
    s = sorted(values)
    n = len(s)
    for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
        ranks = [i + 1 for i, v in enumerate(s) if v == q]
        assert ranks and any(abs(k - p * n) <= 0.01 * n for k in ranks)
    assert r.q1 <= r.median <= r.q3


def test_density_matches_numpy(spark):
    values = [0.5, 0.7, 0.7, 1.1, 2.5, 3.0, 7.9]
    df = spark.createDataFrame([(v,) for v in values], "Total_Bilirubin double")
    got = {r.point: (r.x, r.density) for r in distributions.density_profile(df).collect()}
    v = np.array(values)
    q1, q3 = np.percentile(v, [25, 75])
    h = 0.9 * min(v.std(ddof=1), (q3 - q1) / 1.34) * len(v) ** -0.2
    for i in range(50):
        x = v.min() + i * (v.max() - v.min()) / 49
        d = np.exp(-(((x - v) / h) ** 2) / 2).sum() / math.sqrt(2 * math.pi) / (len(v) * h)
        assert got[i][0] == pytest.approx(x) and got[i][1] == pytest.approx(d)


def test_density_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "Total_Bilirubin double")
    assert {r.density for r in distributions.density_profile(df).collect()} == {None}


VIEW_SCHEMA = "view_id long, age_min int, age_max int, genders array<string>, diagnoses array<string>"
SCORED_SCHEMA = "job_id long, batch_id long, Age int, Gender string, diagnosis string"


def test_cohort_bounds_and_empty_lists(spark):
    sick, healthy = "Malade du foie", "Non malade du foie"
    scored = spark.createDataFrame(
        [(1, 1, a, "Male", sick) for a in [16, 17, 74, 75, None]] + [(1, 1, 30, None, sick), (1, 1, 30, "male", sick)],
        SCORED_SCHEMA,
    )
    views = spark.createDataFrame(
        [(1, 17, 74, ["Male", "Female", "Male"], [sick, healthy]), (2, 17, 74, [], [sick]), (3, 74, 17, ["Male"], [sick]),
         (4, 40, None, ["Male"], [sick])],
        VIEW_SCHEMA,
    )
    got = sorted((r.view_id, r.Age) for r in cohorts.filter_cohorts(scored, views).collect())
    assert got == [(1, 17), (1, 74)]
    kpis = {r.view_id: (r.total_cases, r.positive_cases, r.positive_rate) for r in cohorts.cohort_kpis(scored, views).collect()}
    assert kpis == {1: (2, 2, 100.0), 2: (0, 0, 0.0), 3: (0, 0, 0.0), 4: (0, 0, 0.0)}


def test_batch_kpis_and_deltas(spark):
    sick, healthy = "Malade du foie", "Non malade du foie"
    rows = [(1, 1, 30, "Male", sick)] * 4 + [(1, 1, 30, "Male", healthy)] * 6
    rows += [(1, 2, 30, "Female", sick)] * 6 + [(1, 2, 30, "Female", healthy)] * 2
    rows += [(1, 3, 90, "Male", sick)]
    scored = spark.createDataFrame(rows, SCORED_SCHEMA)
    views = spark.createDataFrame([(1, 17, 74, ["Male", "Female"], [sick, healthy])], VIEW_SCHEMA)
    got = [tuple(r) for r in cohorts.batch_kpis(scored, views).orderBy("batch_id").collect()]
    assert got == [
        (1, 1, 10, 4, 40.0, 10, 4, 40.0),
        (1, 2, 8, 6, 75.0, -2, 2, 35.0),
        (1, 3, 0, 0, 0.0, -8, -6, -75.0),
    ]


def test_checked_join_paths_agree(spark):
    large = spark.createDataFrame([(i % 5, i) for i in range(200)], "k int, v int")
    small = spark.createDataFrame([(k, k * 10) for k in range(3)], "kk int, w int")
    for how in ["inner", "left", "left_semi", "left_anti"]:
        broadcast = join_small(large, small, [("k", "kk")], how=how)
        salted = join_small(large, small, [("k", "kk")], how=how, max_broadcast_bytes=-1, salt_buckets=4)
        assert sorted(map(tuple, broadcast.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)


def test_precision_recall_known_answer(spark):
    rows = [(1, 1, 1.0)] * 331 + [(1, 1, 0.0)] * 7 + [(1, 2, 1.0)] * 4 + [(1, 2, 0.0)] * 958 + [(1, 3, 1.0)]
    log = spark.createDataFrame(rows, "job_id long, Result int, prediction double")
    r = metrics.precision_recall_f1(log).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (331, 4, 7, 958)
    assert (round(r.accuracy, 6), round(r.precision, 6), round(r.recall, 6), round(r.f1, 6)) == (
        0.991538, 0.98806, 0.97929, 0.983655)
    cells = {(c.actual, c.predicted): c.n_rows for c in metrics.confusion_matrix(log).collect()}
    assert cells == {(0, 0): 958, (0, 1): 4, (1, 0): 7, (1, 1): 331}


def test_empty_confusion_has_four_zero_cells(spark):
    log = spark.createDataFrame([(1, 3, 1.0)], "job_id long, Result int, prediction double")
    assert sorted(tuple(r) for r in metrics.confusion_matrix(log).collect()) == [(0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
    r = metrics.precision_recall_f1(log).first()
    assert (r.accuracy, r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0, 0.0)


def test_auc_matches_pair_count(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(400), 2)
    labels = (rng.random(400) < scores).astype(int)
    df = spark.createDataFrame([(float(s), int(l)) for s, l in zip(scores, labels)], "score double, label int")
    r = rank_sum_auc(df, buckets=16).first()
    pos, neg = scores[labels == 1], scores[labels == 0]
    pairs = sum(float((p > neg).sum()) + 0.5 * float((p == neg).sum()) for p in pos)
    assert r.auc == pytest.approx(pairs / (len(pos) * len(neg)))
    assert (r.n_positive, r.n_negative) == (len(pos), len(neg))


def test_model_run_verdicts_and_winner(spark):
    rows = [
        (1, 0, "RandomForest", 0.9999, 0.9963), (1, 1, "LogisticRegression", 0.7221, 0.7209),
        (1, 2, "DecisionTree", 0.9999, 0.9887), (1, 3, "tied", 0.9963, 0.9963), (1, 4, "memorizer", 1.0, 0.75),
        (1, 5, "negative_gap", 0.5, 0.75), (1, 6, "boundary", 0.2, 0.1), (1, 6, "boundary", 0.2, 0.1),
    ]
    runs = spark.createDataFrame(rows, "run_id long, position int, model string, train_accuracy double, test_accuracy double")
    verdict = {r.model: r.overfit for r in model_runs.overfit_verdict(runs).collect()}
    assert verdict == {"RandomForest": False, "LogisticRegression": False, "DecisionTree": False, "tied": False,
                       "memorizer": True, "negative_gap": False, "boundary": False}
    assert [tuple(r) for r in model_runs.best_candidates(runs).collect()] == [(1, 0, "RandomForest", 0.9963)]
    report = {r.model: (r.gap_text, r.verdict, r.is_winner) for r in model_runs.comparison_report(runs).collect()}
    assert report["RandomForest"] == ("0.0036", "ok", True)
    assert report["negative_gap"] == ("-0.2500", "ok", False)


def test_checked_join_with_a_range_condition_agrees_on_both_paths(spark):
    large = spark.createDataFrame([(i % 3, i % 90) for i in range(300)], "g int, age int")
    small = spark.createDataFrame([(0, 10, 20), (1, 30, 30), (2, 50, 40)], "gg int, lo int, hi int")
    cond = (large["age"] >= small["lo"]) & (large["age"] <= small["hi"])
    for how in ["inner", "left"]:
        broadcast = join_small(large, small, [("g", "gg")], how=how, condition=cond)
        salted = join_small(large, small, [("g", "gg")], how=how, condition=cond, max_broadcast_bytes=-1, salt_buckets=5)
        assert sorted(map(tuple, broadcast.collect()), key=str) == sorted(map(tuple, salted.collect()), key=str)


def test_few_wide_rows_are_not_broadcast(spark):
    large = spark.createDataFrame([(k,) for k in range(10)], "k int")
    small = spark.createDataFrame([(k, "x" * 5000, ["y" * 5000]) for k in range(3)], "kk int, text string, list array<string>")
    plans = [join_small(large, small, [("k", "kk")], max_broadcast_bytes=n)._jdf.queryExecution().toString() for n in (29_000, 32_000)]
    assert ["_salt" in plan for plan in plans] == [True, False]


def test_threshold_sweep_matches_counting(spark):
    from hepalens.operators.ranking import threshold_sweep

    rng = np.random.default_rng(3)
    scores = np.round(rng.random(300), 3)
    labels = (rng.random(300) < scores).astype(int)
    df = spark.createDataFrame([(float(s), int(l)) for s, l in zip(scores, labels)], "score double, label int")
    got = {round(r.threshold, 2): r for r in threshold_sweep(df, steps=20).collect()}
    assert len(got) == 21
    for i in range(21):
        t = i / 20
        tp = int(((scores > t) & (labels == 1)).sum())
        fp = int(((scores > t) & (labels == 0)).sum())
        fn = int(((scores <= t) & (labels == 1)).sum())
        r = got[round(t, 2)]
        assert (r.tp, r.fp, r.fn, r.tn) == (tp, fp, fn, len(scores) - tp - fp - fn)
        assert r.precision == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
        assert r.recall == pytest.approx(tp / (tp + fn) if tp + fn else 0.0)


def test_calibration_bins_match_counting(spark):
    from hepalens.operators.ranking import calibration_bins

    rng = np.random.default_rng(5)
    scores = np.round(rng.random(400), 3)
    scores[:5] = 1.0
    labels = (rng.random(400) < scores).astype(int)
    df = spark.createDataFrame([(float(s), int(l)) for s, l in zip(scores, labels)], "score double, label int")
    got = {r.bin: r for r in calibration_bins(df).collect()}
    bins = np.minimum(np.floor(scores * 10), 9).astype(int)
    assert sum(r.n_rows for r in got.values()) == len(scores)
    for b, r in got.items():
        mask = bins == b
        assert r.n_rows == int(mask.sum())
        assert r.mean_score == pytest.approx(scores[mask].mean())
        assert r.observed_share == pytest.approx(labels[mask].mean())
        assert (r.lower, r.upper) == pytest.approx((b / 10, (b + 1) / 10))
