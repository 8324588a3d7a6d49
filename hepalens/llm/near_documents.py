"""Near-duplicate documents: a prefix-tree join of word n-gram sets under Jaccard similarity.

A document's n-grams are put in a global order, so sets form a trie.  Sets that
begin alike stand in one subtree; each subtree is joined on its own, and the walk
through it shares partial overlaps between all sets below a node and leaves out
subtrees that can no longer reach the threshold.  Two similar sets may part early in
one order, so several global orders are used: their number follows from the
threshold, such that a pair at the threshold is missed in all of them less than
once in a thousand million times.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens.llm.arrays import (
    distinct_sorted,
    hash_table,
    map_texts,
    mix,
    short_runs,
    signed,
    text_bytes,
    window_hashes,
    word_hashes,
    word_positions,
)
from hepalens.llm.checkpoints import checkpointed
from hepalens.llm.components import components
from hepalens.llm.groups import by_group, groups_of
from hepalens.operators.joins import join_small

#: Chance that a pair at the threshold shares no subtree.
MISSED = 1e-9

#: N-grams and sets that one task compares at once; larger subtrees are split over tasks.
TASK_NGRAMS = 200_000
TASK_SETS = 400

_TABLE = hash_table(fold_case=True)


def orders_for(threshold: Fraction) -> tuple[int, int]:
    """How many leading n-grams name a subtree, and how many global orders are needed."""
    depth = max(1, round(math.log(0.6) / math.log(float(threshold)))) if threshold < 1 else 4
    # Small sets share their leading n-grams a little less often than large ones.
    return depth, math.ceil(math.log(MISSED) / math.log(1 - float(threshold) ** depth) * 1.15)


def ngram_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each text; a shorter text is one n-gram, an empty one has none."""
    raw, bounds = text_bytes(column)
    starts, ends, first = word_positions(raw, bounds)
    words = word_hashes(raw, starts, ends, _TABLE)
    windows = window_hashes(words, width)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= width:
            yield distinct_sorted(windows[start : end - width + 1])
        else:
            yield mix(window_hashes(words[start:end], end - start) + np.uint64(1)) if end > start else words[:0]


def subtree_keys(ngrams: np.ndarray, multipliers: np.ndarray, depth: int) -> np.ndarray:
    """For each global order, a hash of the set's first ``depth`` n-grams in it."""
    least = np.full((len(multipliers), depth), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(ngrams), 50_000):
        ordered = np.hstack([least, multipliers[:, None] * ngrams[None, start : start + 50_000]])
        least = np.partition(ordered, depth - 1, axis=1)[:, :depth]
    least.sort(axis=1)
    keys = np.arange(len(multipliers), dtype=np.uint64)
    for k in range(depth):
        keys = mix(keys + least[:, k])
    return keys


def tree_links(sets: list[np.ndarray], queries: list[np.ndarray], threshold: Fraction) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the queries that are similar to it, by one walk through the sets' prefix tree."""
    tokens = distinct_sorted(np.concatenate(sets))
    held = np.zeros((len(tokens), len(queries)), bool)
    for k, query in enumerate(queries):
        place = np.minimum(np.searchsorted(tokens, query), len(tokens) - 1)
        held[place[tokens[place] == query], k] = True
    sizes = np.array([len(x) for x in queries])
    up, down = threshold.numerator, threshold.denominator
    widest = max(map(len, sets))
    # Path n-grams that a query may lack: a set of the greatest size still has to reach the threshold.
    most_lacking = (down * widest - up * sizes) / (up + down)
    order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes())
    paths = [np.searchsorted(tokens, sets[k]) for k in order]
    branches = [_shared(a, b) for a, b in zip(paths, paths[1:], strict=False)] + [0]
    walk = [(0, np.arange(len(queries)), np.zeros(len(queries), np.int64))]
    for k, (path, branch) in enumerate(zip(paths, branches, strict=True)):
        while walk[-1][0] > (branches[k - 1] if k else 0):
            walk.pop()
        depth, alive, overlap = walk[-1]
        if branch > depth:
            overlap = overlap + held[path[depth:branch]][:, alive].sum(axis=0)
            within = branch - overlap <= most_lacking[alive]
            depth, alive, overlap = branch, alive[within], overlap[within]
            walk.append((depth, alive, overlap))
        if len(alive):
            total = overlap + held[path[depth:]][:, alive].sum(axis=0)
            yield order[k], alive[down * total >= up * (len(path) + sizes[alive] - total)]


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def _sketches(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Each document with the size of its set, the set's digest as ``node``, and its subtrees."""
    depth, orders = orders_for(threshold)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = mix(np.arange(1, orders + 1, dtype=np.uint64)) | np.uint64(1)
        for run in short_runs(batches, "text"):
            sets = list(ngram_sets(run["text"], width))
            keys = [signed(subtree_keys(x, multipliers, depth)) if len(x) else [] for x in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    run["doc_id"],
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([_digest(x) for x in sets], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "node", "subtrees"],
            )

    schema = "doc_id long, n_shingles long, node binary, subtrees array<long>"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), sketch, schema)


def _digest(ngrams: np.ndarray) -> bytes | None:
    return hashlib.blake2b(ngrams.astype("<u8").tobytes(), digest_size=16).digest() if len(ngrams) else None


def _sets_of(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The n-grams of each of ``nodes`` (node, doc_id), read again from the texts of those documents alone."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "text"):
            sets = list(ngram_sets(run["text"], width))
            stored = pa.array([x.astype("<u8").tobytes() for x in sets], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(x) for x in sets], pa.binary()), stored], names=["node", "ngrams"]
            )

    no_id = F.lit(-(1 << 63))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("doc_id"), "text")
    wanted = nodes.select(F.coalesce("doc_id", no_id).alias("wanted")).distinct()
    found = join_small(texts, wanted, [("doc_id", "wanted")], how="left_semi").select("text")
    found = map_texts(found, read, "node binary, ngrams binary").where("node is not null")
    return found.groupBy("node").agg(F.first("ngrams").alias("ngrams"))


def _links(tasks: DataFrame, threshold: Fraction) -> DataFrame:
    """Links of every ``task``'s sets (node, ngrams) with those marked ``asks``, as few as connect them.

    Sets of one ``root`` are connected already.
    """

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, "task"):
            nodes = group["node"].to_pylist()
            sets = [np.frombuffer(x, "<u8") for x in group["ngrams"].to_pylist()]
            asking = np.flatnonzero(group["asks"].to_numpy(zero_copy_only=False))
            names: dict[bytes, int] = {}
            root = np.array([names.setdefault(x, len(names)) for x in group["root"].to_pylist()])
            if len(names) < 2 or not len(asking):
                continue
            found = []
            for k, alike in tree_links(sets, [sets[q] for q in asking], threshold):
                others = asking[alike]
                for label in np.unique(root[others]):
                    if label != root[k]:
                        found.append((nodes[k], nodes[others[root[others] == label][0]]))
                        root[root == label] = root[k]
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])

    columns = tasks.select("task", "node", "root", "asks", "ngrams")
    return by_group(columns, "task").mapInArrow(link, "a binary, b binary")


def near_groups(docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Words are split at ASCII white space and A-Z count as lower case.  Documents
    link when the Jaccard similarity of their sets of ``width``-word n-grams is at
    least ``threshold``; component_id is the smallest doc_id that links can reach.
    Equal sets are compared once.  A text without words, or a null, links with
    nothing.
    """
    rows = checkpointed(_sketches(docs, width, threshold))
    # Exact copies share one node from here on.
    sets = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.first("n_shingles").alias("size"),
        F.first("subtrees").alias("subtrees"),
    )
    sets = checkpointed(sets)
    placed = sets.select("node", "copies", "size", F.explode("subtrees").alias("subtree"))
    # The set with the most copies is the likeliest original, to which most others in its subtree link.
    heads = placed.groupBy("subtree").agg(F.count("*").alias("held"), F.max(F.struct("copies", "node")).alias("head"))
    heads = heads.where("held > 1").select("subtree", F.col("head.node").alias("head"))
    members = checkpointed(placed.join(heads, "subtree").select("head", "node", "size").distinct())

    parts = F.ceil(F.greatest(F.sum("size") / TASK_NGRAMS, F.count("*") / TASK_SETS)).cast("int")
    blocks = members.groupBy("head").agg(parts.alias("parts"))
    members = members.join(blocks, "head").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    # The head is compared with every part of its block.
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    first = members.withColumn("part", F.explode(F.when(F.col("node") == F.col("head"), every_part).otherwise(F.array("part"))))
    first = first.select(F.xxhash64("head", "part").alias("task"), "node", F.col("node").alias("root"), F.lit(True).alias("asks"))
    needed = checkpointed(_sets_of(docs, members.select("node").distinct().join(sets.select("node", "doc_id"), "node"), width))
    links = checkpointed(_links(first.join(needed, "node"), threshold))
    links = checkpointed(links.unionByName(_links(_apart(members, links).join(needed, "node"), threshold)))

    reached = components(links)
    named = rows.select("doc_id", "n_shingles", "node").join(reached, "node", "left")
    named = named.withColumn("root", F.coalesce("root", "node"))
    least = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Tasks for pairs in different parts of a block that links do not connect yet.

    In each block, the sets outside its largest component are compared with all
    others; a block that is one component needs nothing more.
    """
    split = members.where("parts > 1").join(components(links), "node", "left")
    split = split.withColumn("root", F.coalesce("root", "node"))
    counts = split.groupBy("head", "root").agg(F.count("*").alias("held"), F.sum("size").alias("sizes"))
    main = counts.groupBy("head").agg(
        F.max(F.struct("held", "root", "sizes")).alias("main"),
        F.sum("held").alias("held"),
        F.sum("sizes").alias("sizes"),
    )
    others = F.greatest((F.col("sizes") - F.col("main.sizes")) / TASK_NGRAMS, (F.col("held") - F.col("main.held")) / TASK_SETS)
    main = main.select("head", F.col("main.root").alias("main"), F.ceil(others).cast("int").alias("asked"))
    split = checkpointed(split.join(main.where("asked > 0"), "head"))
    told = split.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("asked") - 1))).withColumn("asks", F.lit(False))
    asks = split.where("root <> main").withColumn("turn", F.pmod(F.xxhash64(F.lit(1), "node"), F.col("asked")).cast("int"))
    asks = asks.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("asks", F.lit(True))
    both = told.unionByName(asks.select(told.columns))
    return both.select(F.xxhash64("head", "part", "turn").alias("task"), "node", "root", "asks")


def keep_one_of_each_group(docs: DataFrame, width: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """The rows of ``docs`` without near-duplicates of a document with a smaller doc_id, with all columns.

    Repeated rows of one doc_id are one document; rows without a doc_id stay.
    """
    groups = near_groups(docs, width, threshold)
    dropped = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_groups(docs, width=3, threshold=Fraction(9, 10))
