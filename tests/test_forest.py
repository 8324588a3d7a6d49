"""Forests learn from every row, and neither the size of pieces nor the partitions change them."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from helpers import tables_dir
from hepalens.plans import forest
from hepalens.plans import model as M


@pytest.fixture(scope="module")
def prepared(spark):
    train, test = M.split(M.labelled(spark.read.parquet(f"{tables_dir('sf0.01')}/lab_results.parquet")))
    prep = M.fit_preprocessing(train)
    return prep.transform(train).persist(), prep.transform(test).persist()


def chances(model, rows):
    return {(r.record_id, r.score) for r in M.sick_probability(rows, model, ["record_id"]).collect()}


@pytest.mark.parametrize("estimator", [M.random_forest(trees=4, depth=12), M.decision_tree(depth=12)])
def test_pieces_and_partitions_do_not_change_the_trees(monkeypatch, prepared, estimator):
    train, test = prepared
    whole = chances(estimator.fit(train), test)
    monkeypatch.setattr(forest, "PIECE_ROWS", 300)
    monkeypatch.setattr(forest, "DEALT_ROWS", 500)
    assert chances(estimator.fit(train.repartition(7)), test) == whole


def test_all_training_rows_are_fitted(spark):
    rows = spark.range(200_001).withColumnRenamed("id", "record_id")
    kept = M.fitting_rows(rows)
    assert kept.count() == 200_001
    kept.unpersist()


def test_trees_over_some_hundred_thousand_rows_grow_in_one_pass(monkeypatch, spark):
    def counted_again(*_):
        raise AssertionError("rows were read again to split a node")

    monkeypatch.setattr(forest.Forest, "_split_large", counted_again)
    digits = F.array(*[(F.col("id") / 20**i % 20).cast("int").cast("double") for i in range(4)])
    label = (F.xxhash64("id") % 2 == 0).cast("int")
    rows = spark.range(150_000).select("id", array_to_vector(digits).alias(M.FEATURES), label.alias(M.LABEL))
    model = M.random_forest(trees=2, depth=3).fit(rows)
    assert model.trees.count() == 2


def test_bin_limits_are_exact_without_all_values_in_one_task(monkeypatch, prepared):
    rows = prepared[0]
    shares = F.array(*[F.lit(k / 31) for k in range(32)])
    slots = [vector_to_array(M.FEATURES)[i] for i in range(10)]
    exact = rows.agg(*[F.percentile(x, shares).alias(str(i)) for i, x in enumerate(slots)]).first()

    def all_in_one_task(*_):
        raise AssertionError("all different values meet in one task")

    monkeypatch.setattr(forest.F, "percentile", all_in_one_task)
    limits = forest.bin_limits(rows, M.FEATURES)
    assert [x.tolist() for x in limits] == [sorted({v for v in values if v < values[-1]}) for values in exact]


def test_rows_of_one_label_give_a_single_leaf(monkeypatch, prepared):
    train, test = prepared
    monkeypatch.setattr(forest, "PIECE_ROWS", 300)
    model = M.random_forest(trees=3, depth=5).fit(train.withColumn(M.LABEL, F.lit(1)))
    assert {score for _, score in chances(model, test)} == {1.0}


def test_a_saved_forest_scores_as_before(prepared, tmp_path):
    train, test = prepared
    model = PipelineModel(stages=[M.random_forest(trees=3, depth=8).fit(train)])
    loaded = M.load_model(M.save_model(model, str(tmp_path / "model")))
    assert chances(loaded, test) == chances(model, test)


def test_rows_are_drawn_once_on_average():
    codes = np.arange(200_000)
    for n in (1, 5, 200):
        drawn = forest.bootstrap_weights(codes, np.full(len(codes), n), forest.tree_key(42, 0))
        assert drawn.mean() == pytest.approx(n, rel=0.01)
        assert drawn.var() == pytest.approx(n, rel=0.02)
