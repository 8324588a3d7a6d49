"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

A vector's signs against random hyperplanes name a bucket in each of several
tables.  Vectors of one bucket are compared exactly.  Buckets stay small because the
number of hyperplanes follows the number of vectors, and the number of tables
follows from both, so that the share of pairs found is the same at every size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens.llm.arrays import mix, signed
from hepalens.llm.checkpoints import checkpointed
from hepalens.llm.components import components
from hepalens.llm.groups import by_group, groups_of

#: Chance that a pair at the threshold shares no bucket.
MISSED = 0.001

#: Vectors that one task compares with each other; larger buckets are split over tasks.
TASK_VECTORS = 1000


def tables_for(vectors: int, least_cosine: float) -> tuple[int, int]:
    """Hyperplanes for each table, and tables."""
    planes = max(8, round(math.log2(max(vectors, 1))) - 3)
    same_side = 1 - math.acos(least_cosine) / math.pi
    return planes, math.ceil(math.log(MISSED) / math.log(1 - same_side**planes))


_planes: dict[tuple[int, int], np.ndarray] = {}


def hyperplanes(size: int, count: int) -> np.ndarray:
    """The same ``count`` random directions on every worker."""
    if (size, count) not in _planes:
        _planes[size, count] = np.random.default_rng(size).standard_normal((count, size))
    return _planes[size, count]


def _hashed(vectors: DataFrame, planes: int, tables: int) -> DataFrame:
    """Each row with the digest of its label and vector, the vector at length 1, and its buckets.

    A vector that links with nothing has no digest.
    """

    def place(vector: list | None, label: int | None) -> tuple[bytes | None, bytes | None, list]:
        values = np.array([np.nan] if vector is None else vector, np.float64) + 0.0  # no negative zeros
        length = np.linalg.norm(values) if np.isfinite(values).all() else 0
        if label is None or not 0 < length < np.inf:
            return None, None, []
        unit = values / length
        sides = (hyperplanes(len(unit), planes * tables) @ unit > 0).reshape(tables, planes)
        key = mix(np.arange(tables, dtype=np.uint64) + np.uint64((label % (1 << 40)) << 20))
        key = mix(key + np.uint64(len(unit)))
        for k in range(planes):
            key = mix(key + sides[:, k].astype(np.uint64))
        node = hashlib.blake2b(f"{label} ".encode() + values.tobytes(), digest_size=16).digest()
        return node, unit.tobytes(), signed(key)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                run = batch.slice(start, 2000)
                rows = map(place, run["embedding"].to_pylist(), run["label"].to_pylist())
                nodes, units, buckets = zip(*rows, strict=True)
                columns = [pa.array(nodes, pa.binary()), pa.array(units, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([run["vec_id"], *columns], names=["vec_id", "node", "unit", "buckets"])

    chosen = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("long")
    )
    return chosen.mapInArrow(hashed, "vec_id long, node binary, unit binary, buckets array<long>")


def group_roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``size`` items can reach by links from ``i`` to ``j`` and back."""
    root = np.arange(size)
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        root = root[root]
        if (root == before).all():
            return root


def _compared(tasks: DataFrame, least_cosine: float) -> DataFrame:
    """For every vector of a ``task``: the rows it links to, and links (a, b) that connect the same vectors.

    A pair counts in the first table that puts both into one bucket.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, "task"):
            if group.num_rows < 2:
                continue
            units = np.frombuffer(b"".join(group["unit"].to_pylist()), np.float64).reshape(group.num_rows, -1)
            close = units @ units.T >= least_cosine
            np.fill_diagonal(close, False)
            parts = group["part"].to_numpy()
            if parts[0] != parts.min() or parts.max() != parts.min():
                close &= parts[:, None] != parts[None, :]  # pairs within a part have a task of their own
            i, j = np.nonzero(close)
            if not len(i):
                continue
            buckets = np.array(group["buckets"].to_pylist())
            tables = group["table"].to_numpy()
            new = np.argmax(buckets[i] == buckets[j], axis=1) == tables[i]
            i, j = i[new], j[new]
            copies = group["copies"].to_numpy()
            linked = np.bincount(i, weights=copies[j], minlength=group.num_rows).astype(np.int64)
            some = np.flatnonzero(linked)
            if not len(some):
                continue
            nodes = group["node"].to_pylist()
            root = group_roots(group.num_rows, i, j)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([nodes[k] for k in some], pa.binary()),
                    pa.array([nodes[k] for k in root[some]], pa.binary()),
                    pa.array(linked[some]),
                ],
                names=["a", "b", "linked"],
            )

    columns = tasks.select("task", "part", "table", "node", "unit", "buckets", "copies")
    return by_group(columns, "task").mapInArrow(compare, "a binary, b binary, linked long")


def near_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label) with its links.

    Vectors of the same label link when their cosine is at least ``least_cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id that links can reach, and ``kept`` marks that row.  Equal
    vectors are compared once.  A vector that is null, zero or not finite, and one
    without a label, links with nothing.
    """
    rows = checkpointed(_hashed(vectors, *tables_for(vectors.count(), least_cosine)))
    held = rows.where("node is not null")
    distinct = checkpointed(
        held.groupBy("node").agg(F.count("*").alias("copies"), F.first("unit").alias("unit"), F.first("buckets").alias("buckets"))
    )
    placed = distinct.select("node", F.posexplode("buckets").alias("table", "bucket"))
    parts = F.ceil(F.count("*") / TASK_VECTORS).cast("int")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("held"), parts.alias("parts")).where("held > 1")
    placed = placed.join(shared, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    # Every two parts of a bucket meet in one task, and each part has one of its own.
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    task = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    found = checkpointed(_compared(placed.withColumn("task", task).join(distinct, "node"), least_cosine))

    counts = found.groupBy("a").agg(F.sum("linked").alias("linked")).withColumnRenamed("a", "node")
    named = rows.select("vec_id", "node").join(distinct.select("node", "copies"), "node", "left")
    named = named.join(counts, "node", "left").join(components(found.select("a", "b")), "node", "left")
    named = named.withColumn("root", F.coalesce("root", "node"))
    least = named.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return named.join(least, "root", "left").select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
