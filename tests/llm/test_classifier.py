"""The quality classifier: trees against a plain walk, and accuracy on documents it has not learned from."""

import numpy as np
import pytest

from helpers import tables_dir
from hepalens.llm import classifier
from hepalens.llm.boosted_trees import fit_trees


def walk(trees, row):
    total = trees.start
    for columns, limits, leaves in zip(trees.columns, trees.limits, trees.leaves, strict=True):
        node = 0
        while node < len(columns):
            node = 2 * node + (2 if row[columns[node]] > limits[node] else 1)
        total += leaves[node - len(columns)]
    return 1 / (1 + np.exp(-total))


def test_flat_trees_equal_a_plain_walk():
    draws = np.random.default_rng(3)
    rows = draws.normal(size=(500, 4)).round(1)
    labels = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)).astype(float)
    trees = fit_trees(rows[:300], labels[:300], trees=30, depth=3)
    scores = trees.score(rows)
    assert scores == pytest.approx([walk(trees, x) for x in rows])
    assert ((scores[300:] > 0.5) == labels[300:]).mean() > 0.9


@pytest.mark.parametrize("labels,score", [([], 0.5), ([1.0, 1.0], 0.75)])
def test_one_label_gives_its_share(labels, score):
    trees = fit_trees(np.zeros((len(labels), 2)), np.array(labels))
    assert trees.score(np.ones((3, 2))) == pytest.approx([score] * 3)
    assert len(trees.score(np.ones((0, 2)))) == 0


def test_held_out_documents_are_told_apart(spark):
    folder = tables_dir("sf0.1")
    scores = classifier.document_scores(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert scores.count() == docs.count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").toPandas()
    good, bad = found[found.quality == 1], found[found.quality == 0]
    assert len(bad) > 50
    assert good.predicted.mean() > 0.95
    assert bad.predicted.mean() < 0.2
    assert (found.predicted == (found.score >= 0.7)).all()


def test_odd_texts_are_scored(spark, odd_docs):
    labels = [(1, 1), (1, 0), (2, 1), (3, 0), (3, 0), (4, None), (5, 7), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    trees = classifier.fit_classifier(odd_docs, labels)
    rows = classifier.classify_quality(odd_docs, trees).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id in (0, 1)}) == 1  # null and empty
    assert classifier.classify_quality(odd_docs.limit(0), trees).count() == 0
    none = classifier.fit_classifier(odd_docs.limit(0), labels.limit(0))
    assert {r.score for r in classifier.classify_quality(odd_docs, none).collect()} == {0.5}
