"""Training from uploads, importance by permutation, depth tuning and rescoring."""

import pytest
from pyspark.sql import functions as F

from helpers import tables_dir
from hepalens.functions.splits import is_training
from hepalens.plans import model as M
from hepalens.plans import records, training

FOLDER = "sf0.01"


def majority(labels):
    share = labels.agg(F.avg(M.LABEL)).first()[0]
    return max(share, 1 - share)


def test_uploads_become_a_saved_winner(spark):
    folder = tables_dir(FOLDER)
    training.saved_winner(spark, folder)
    other = spark.read.parquet(f"{training.models_dir(spark, folder)}/comparison_report").collect()
    rows = training.train_from_uploads(spark, folder).collect()

    read = records.read_training_csv(spark, folder).withColumn("place", F.expr("file_name || ':' || line_no"))
    used = M.labelled(read).where("Age is not null")
    train, test = used.where(is_training("place")), used.where(~is_training("place"))
    assert [r.model for r in sorted(rows)] == ["RandomForest", "LogisticRegression", "DecisionTree"]
    assert {(r.n_train, r.n_test) for r in rows} == {(train.count(), test.count())}
    best, = [r for r in rows if r.is_best]
    assert best.test_accuracy == max(r.test_accuracy for r in rows) > majority(test)

    root = training.uploads_dir(spark, folder)
    excluded = {r.reason: r.n_rows for r in spark.read.parquet(f"{root}/excluded").collect()}
    assert excluded["missing Age"] == read.where("Age is null").count()
    assert excluded["missing Result"] == read.where("Age is not null and Result is null").count()
    assert sum(excluded.values()) == read.count() - used.count()
    assert spark.read.parquet(f"{root}/features").count() == used.count()
    model = M.load_model(f"{root}/{M.best_model_name(best.model)}")
    correct = model.transform(test).agg(F.avg((F.col("prediction") == F.col(M.LABEL)).cast("double"))).first()[0]
    assert correct == pytest.approx(best.test_accuracy)
    assert spark.read.parquet(f"{training.models_dir(spark, folder)}/comparison_report").collect() == other
