"""Whitening of embeddings: uncorrelated components of variance 1, from exact covariances.

Every covariance follows from variances alone (polarisation): that of two dimensions is
half of what the variance of their sum exceeds their own variances by.  So Spark only
adds up squares, one for each dimension and each sum of two dimensions.  Entries become
whole numbers first, and the squares of their distances from the mean add up exactly, in
any order and on any number of machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000

#: Components for each vector.
COMPONENTS = 8

#: Numbers that one step works on, which bounds a task's memory.
STEP_VALUES = 1 << 18

#: Entries beyond this have no whole number of 64 bits with room to add two.
LARGEST = 2.0**51


@dataclass(frozen=True)
class Whitening:
    """Mean and components of ``rows`` vectors; ``floors`` and ``rests`` are the mean's whole part and rows times the rest."""

    rows: int
    floors: np.ndarray
    rests: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def whole_vectors(batches: Iterable[pa.RecordBatch], size: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows whose vectors are whole, in runs of one length (``size`` if given), and their whole numbers."""
    for batch in batches:
        column = batch["embedding"]
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy().astype(np.int64)
        entries = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy()
        starts = np.cumsum(lengths) - lengths
        bad = np.concatenate([[0], np.cumsum(~(np.abs(entries) < LARGEST))])
        whole = bad[starts + lengths] == bad[starts]
        for length in np.unique(lengths[whole]).tolist() if size is None else [size]:
            rows = np.flatnonzero(whole & (lengths == length)) if length else []
            step = max(1, STEP_VALUES // max(length, 1))
            for part in (rows[k : k + step] for k in range(0, len(rows), step)):
                found = entries[starts[part][:, None] + np.arange(length)]
                yield batch.take(pa.array(part)), np.floor(found * SCALE).astype(np.int64) + SHIFT


def exact_squares(values: np.ndarray) -> np.ndarray:
    """The sum of squares of each column, exact whatever its size."""
    largest = int(np.abs(values).max(initial=0))
    if largest * largest * max(len(values), 1) < 1 << 63:
        return np.einsum("ij,ij->j", values, values)
    return (values.astype(object) ** 2).sum(axis=0)


def _decimals(values: np.ndarray) -> pa.Array:
    return pa.array(values.tolist(), pa.decimal128(38, 0))


def sums(vectors: DataFrame) -> DataFrame:
    """Vectors and sum of their entries for each length and dimension."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for _, values in whole_vectors(batches):
            held = found.setdefault(values.shape[1], [0, 0])
            held[0] += len(values)
            held[1] += values.astype(object).sum(axis=0) if np.abs(values).max() > 1 << 40 else values.sum(axis=0).astype(object)
        for size, (rows, total) in found.items():
            columns = [pa.repeat(size, size), pa.array(range(size)), pa.repeat(rows, size), _decimals(total)]
            yield pa.RecordBatch.from_arrays(columns, names=["size", "dimension", "rows", "total"])

    parts = vectors.select("embedding").mapInArrow(add, "size long, dimension long, rows long, total decimal(38,0)")
    return parts.groupBy("size", "dimension").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))


def squares(vectors: DataFrame, floors: np.ndarray) -> DataFrame:
    """Sum of squared distances from ``floors`` for each dimension (``i`` equals ``j``) and each sum of two."""
    size = len(floors)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(size - i, object) for i in range(size)]
        for _, values in whole_vectors(batches, size):
            centred = values - floors
            for i in range(size):
                found[i][0] += int(exact_squares(centred[:, i : i + 1])[0])
                found[i][1:] += exact_squares(centred[:, i : i + 1] + centred[:, i + 1 :])
        for i, total in enumerate(found):
            columns = [pa.repeat(i, size - i), pa.array(range(i, size)), _decimals(total)]
            yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "total"])

    parts = vectors.select("embedding").mapInArrow(add, "i long, j long, total decimal(38,0)")
    return parts.groupBy("i", "j").agg(F.sum("total").alias("total"))


def covariance(rows: int, rests: list[int], found: Iterable[tuple[int, int, int]]) -> np.ndarray:
    """The covariance matrix from sums of squared distances from the whole part of the mean."""
    # rows² times a variance is a whole number: what is left of the mean is taken off exactly.
    variances = {(i, j): rows * int(total) - (rests[i] if i == j else rests[i] + rests[j]) ** 2 for i, j, total in found}
    matrix = np.zeros((len(rests), len(rests)))
    for (i, j), of_sum in variances.items():
        value = of_sum if i == j else (of_sum - variances[i, i] - variances[j, j]) // 2
        matrix[i, j] = matrix[j, i] = value / rows**2
    return matrix


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Mean and up to ``most`` components of all whole vectors of the most frequent length; None if there are none.

    Components without variance are left out: there are as many as the vectors have independent directions.
    """
    totals = sums(vectors).collect()  # one short row for each dimension
    if not totals:
        return None
    rows, size = max((x["rows"], x["size"]) for x in totals)
    total = {x["dimension"]: int(x["total"]) for x in totals if x["size"] == size}
    floors, rests = zip(*(divmod(total[k], rows) for k in range(size)), strict=True)
    matrix = covariance(rows, list(rests), squares(vectors, np.array(floors)).collect())
    variances, components = np.linalg.eigh(matrix)
    variances, components = variances[::-1][:most], components[:, ::-1][:, :most]
    held = variances > np.finfo(float).eps * size * max(variances[0], 0)
    components = components[:, held] * np.where(components[np.abs(components).argmax(axis=0), np.arange(len(held))] < 0, -1, 1)[held]
    explained = variances[held] / np.trace(matrix) if held.any() else variances[held]
    return Whitening(rows, np.array(floors), np.array(rests, object), components, variances[held], explained)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Each whole vector (vec_id, embedding) as its ``whitened`` components, and its ``deviation`` from the mean.

    The deviation is the exact squared distance from the mean, times the squared number of fitted vectors.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        scaled = fit.components / np.sqrt(fit.variances)
        rests = fit.rests.astype(np.float64) / fit.rows
        for batch, values in whole_vectors(batches, len(fit.floors)):
            centred = values - fit.floors
            if fit.rows * (int(np.abs(centred).max()) + 1) < 1 << 31:
                deviation = ((fit.rows * centred - fit.rests.astype(np.int64)) ** 2).astype(object).sum(axis=1)
            else:
                deviation = ((fit.rows * centred.astype(object) - fit.rests) ** 2).sum(axis=1)
            found = pa.array(((centred - rests) @ scaled).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], _decimals(deviation), found], names=["vec_id", "deviation", "whitened"])

    found = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return found.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of ``whitened`` vectors is from the identity, at its worst entry."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True)), default=0.0)


WHITENED = """vec_id long, component int, n long, deviation long, whitened double, explained double,
    identity_error double"""


def whitened_components(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """One row for each whole vector of ``vectors`` (vec_id, embedding) and component, numbered from 1.

    Left out are vectors that are null or empty, hold a null, a non-finite entry or one beyond
    2^51, or differ in length from most others.  Repeated vectors count each, other columns are
    not read, and an empty table gives no rows.  Equal vectors alone have no components.
    ``deviation`` is null where it exceeds 64 bits; ``whiten`` gives it in full.
    """
    fitted = fit_whitening(vectors, most)
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    found = whiten(vectors, fitted)
    error = identity_error(found, len(fitted.variances))
    rows = found.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("k", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fitted.explained.tolist()), F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whitened_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
