"""Whitened embeddings compared with exact arithmetic in one process."""

import math
from fractions import Fraction

import numpy as np
import pytest

from helpers import tables_dir
from hepalens.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, component string"


def whole(vector):
    if not vector or any(c is None or not math.isfinite(c) for c in vector):
        return None
    return [math.floor(1024 * c) + 100_000 for c in vector]


def check(rows, found, most=8):
    """Rows of (vec_id, vector) against the rows of ``whitened_components``."""
    kept = [(k, x) for k, v in rows if (x := whole(v))]
    n, size = len(kept), len(kept[0][1])
    sums = [sum(x[d] for _, x in kept) for d in range(size)]
    centred = np.array([[float(Fraction(n * x[d] - sums[d], n)) for d in range(size)] for _, x in kept])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    expected = centred @ vectors / np.sqrt(values)
    by_key = {(r.vec_id, r.component): r for r in found}
    assert len(by_key) == len(found) == n * min(most, size)
    got = np.array([[by_key[k, c + 1].whitened for c in range(len(values))] for k, _ in kept])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected * signs, atol=1e-6)
    assert np.abs(got.T @ got / n - np.eye(len(values))).max() < 1e-6
    for k, x in kept:
        row = by_key[k, 1]
        assert (row.n, row.deviation) == (n, sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True)))
        assert row.identity_error < 1e-6
    explained = [by_key[kept[0][0], c + 1].explained for c in range(len(values))]
    assert explained == pytest.approx(values / np.trace(centred.T @ centred / n), rel=1e-6)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_given_embeddings(spark, tables):
    table = spark.read.parquet(f"{tables_dir(tables)}/embeddings.parquet")
    rows = [(x["vec_id"], x["embedding"]) for x in table.collect()]
    check(rows, W.whitened_components(table).collect())


def test_odd_vectors_are_left_out(spark):
    draws = np.random.default_rng(1).normal(size=(60, 3)).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(draws)] + [(100, draws[0].tolist())]
    odd = [None, [], [1.0, None, 2.0], [math.nan, 0.0, 0.0], [math.inf, 0.0, 0.0], [1e30, 0.0, 0.0], [1.0, 2.0]]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows] + [(200 + k, v, "x") for k, v in enumerate(odd)], SCHEMA)
    check(rows, W.whitened_components(table).collect())


def test_large_entries_stay_exact(spark):
    """Squares beyond 64 bits."""
    rows = [(k, [float(k * 2**32), float(k % 3 - 1) * 2**30]) for k in range(9)]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], SCHEMA)
    fitted = W.fit_whitening(table)
    numbers = [whole(v) for _, v in rows]
    sums = [sum(x) for x in zip(*numbers, strict=True)]
    exact = {k: sum((9 * a - s) ** 2 for a, s in zip(x, sums, strict=True)) for k, x in enumerate(numbers)}
    assert {r.vec_id: int(r.deviation) for r in W.whiten(table, fitted).collect()} == exact


def test_no_directions_no_rows(spark):
    for rows in [[], [(1, None, "x")], [(1, [0.5, 0.5], "x")], [(k, [0.5, 0.5], "x") for k in range(5)]]:
        found = W.whitened_components(spark.createDataFrame(rows, SCHEMA))
        assert found.count() == 0
        assert [f.name for f in found.schema][-1] == "identity_error"
    line = spark.createDataFrame([(k, [float(k), float(k)], "x") for k in range(5)], SCHEMA)
    assert {r.component for r in W.whitened_components(line).collect()} == {1}
