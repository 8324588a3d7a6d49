"""Decision trees and random forests that grow on all rows, however many there are.

Every row becomes one number: five bits for the bin of each feature slot, then
its label.  A tree starts as one node that holds all rows.  While a node holds
more than ``PIECE_ROWS`` different rows, its split is found from counts that
tasks add up.  Each smaller node, a *piece*, gets its rows in one group and
grows to its leaves there.  No task holds all rows, and the nodes are kept
as a table.

Splits and bootstrap weights depend on the rows' values and the seed alone, so
files, partitions and the size of pieces do not change the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens import workspace

BIN_BITS = 5
BINS = 1 << BIN_BITS
#: Different rows that one task grows a subtree from at most.  So many take it a few seconds and under
#: 100 MB, while each level that is split by added counts reads all rows again.
PIECE_ROWS = 1_000_000
#: Rows that a task deals to the trees at a time, and nodes whose counts it holds at a time.
DEALT_ROWS, COUNTED_NODES = 500_000, 2048
#: Ranges that the values of a feature slot are counted in to find their percentiles.
RANGES = 1024
#: Bytes of trees that pass the driver at a time on their way to scoring tasks.
SHARED_BYTES = 4 << 20

#: A node while its tree grows; the right child follows the left one, and leaves have slot -1.
NODE = np.dtype([("slot", "i1"), ("bin", "i1"), ("left", "i4"), ("value", "f4")])
_REF_BITS = 26
_REF = (1 << _REF_BITS) - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes (the finalizer of SplitMix64)."""
    x = np.asarray(x).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def tree_key(seed: int, tree: int) -> np.ndarray:
    return mixed(mixed(np.array([seed])) + np.uint64(tree))


def _poisson_steps(mean: int) -> np.ndarray:
    chances = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(mean + 40)]
    return np.cumsum(chances)


_STEPS = {n: _poisson_steps(n) for n in range(1, 32)}


def bootstrap_weights(codes: np.ndarray, counts: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How often each row is drawn: Poisson with mean 1 for each of its ``counts`` occurrences."""
    hashes = mixed(codes.astype(np.uint64) ^ key)
    u = ((hashes >> np.uint64(11)).astype(float) + 0.5) / 2**53
    drawn = np.searchsorted(_STEPS[1], u, side="right")
    for n in np.unique(counts[counts > 1]):
        at = counts == n
        if n in _STEPS:
            drawn[at] = np.searchsorted(_STEPS[n], u[at], side="right")
        else:  # a normal distribution is close enough for large means
            angle = (mixed(hashes[at]) >> np.uint64(11)).astype(float) / 2**53
            normal = np.sqrt(-2 * np.log(u[at])) * np.cos(2 * np.pi * angle)
            drawn[at] = np.maximum(np.rint(n + math.sqrt(n) * normal), 0)
    return drawn


def tried_slots(keys: np.ndarray, slots: int, tried: int) -> np.ndarray:
    """The feature slots that each node may split on, a random subset by the node's key."""
    if tried >= slots:
        return np.tile(np.arange(slots), (len(keys), 1))
    ranks = mixed(keys[:, None] + mixed(np.arange(slots)))
    return np.argsort(ranks, axis=1)[:, :tried]


def class_counts(codes: np.ndarray, weights: np.ndarray, at: np.ndarray, options: np.ndarray, slots: int) -> np.ndarray:
    """Weight by node, tried slot, bin and label of rows that stand at node ``at``."""
    n, tried = options.shape
    first = at * (2 * BINS) + ((codes >> (BIN_BITS * slots)) & 1)
    found = np.empty((n, tried, BINS, 2))
    for i in range(tried):  # one slot at a time needs the least memory
        bins = (codes >> (BIN_BITS * options[:, i])[at]) & (BINS - 1)
        found[:, i] = np.bincount(first + 2 * bins, weights, n * BINS * 2).reshape(n, BINS, 2)
    return found


def best_splits(counts: np.ndarray, options: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per node: the slot (-1 if no split lowers the Gini impurity), the last bin that goes left, and the left and right class weights."""
    left = counts.cumsum(axis=2)
    total = left[:, :1, -1:]
    right = total - left
    # Sums over the two labels are written out, as they are much faster so.
    n_left, n_right = left[..., 0] + left[..., 1], right[..., 0] + right[..., 1]
    purity = (left[..., 0] ** 2 + left[..., 1] ** 2) / np.maximum(n_left, 1)
    purity += (right[..., 0] ** 2 + right[..., 1] ** 2) / np.maximum(n_right, 1)
    purity[(n_left == 0) | (n_right == 0)] = -1
    best = purity.reshape(len(counts), -1).argmax(axis=1)
    option, last = np.divmod(best, BINS)
    nodes = np.arange(len(counts))
    weight = total.sum(axis=3)[:, 0, 0]
    gain = purity[nodes, option, last] - (total[:, 0, 0] ** 2).sum(axis=1) / np.maximum(weight, 1)
    slot = np.where(gain > 1e-12 * weight, options[nodes, option], -1)
    return slot, last, left[nodes, option, last], right[nodes, option, last]


def _interleaved(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.stack([a, b], axis=1).reshape(-1, *a.shape[1:])


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Keys of the left and right child of each node, in turn."""
    return _interleaved(mixed(keys + np.uint64(1)), mixed(keys + np.uint64(2)))


def grown(codes: np.ndarray, weights: np.ndarray, key: np.ndarray, depth: int, slots: int, tried: int) -> np.ndarray:
    """The subtree over these rows, level by level."""
    labels = (codes >> (BIN_BITS * slots)) & 1
    classes = np.bincount(labels, weights, 2)[None, :]
    keys, at, levels, n_nodes = key, np.zeros(len(codes), np.int64), [], 0
    while len(classes):
        level = np.zeros(len(classes), NODE)
        level["slot"], level["value"] = -1, classes[:, 1] / np.maximum(classes.sum(axis=1), 1)
        levels.append(level)
        n_nodes += len(level)
        mixed_nodes = (classes > 0).all(axis=1) & (depth > 0)
        numbers = np.flatnonzero(mixed_nodes)
        keep = mixed_nodes[at]
        codes, weights, at = codes[keep], weights[keep], (np.cumsum(mixed_nodes) - 1)[at[keep]]
        order = np.argsort(at)
        codes, weights, at = codes[order], weights[order], at[order]
        options = tried_slots(keys[numbers], slots, tried)
        found = []
        for first in range(0, len(numbers), COUNTED_NODES):
            some = options[first : first + COUNTED_NODES]
            a, b = np.searchsorted(at, [first, first + len(some)])
            found.append(best_splits(class_counts(codes[a:b], weights[a:b], at[a:b] - first, some, slots), some))
        if not found:
            break
        slot, last, left, right = (np.concatenate(x) for x in zip(*found, strict=True))
        split = slot >= 0
        parents = numbers[split]
        level["slot"][parents], level["bin"][parents] = slot[split], last[split]
        level["left"][parents] = n_nodes + 2 * np.arange(len(parents))
        keep = split[at]
        codes, weights, at = codes[keep], weights[keep], at[keep]
        goes_right = ((codes >> (BIN_BITS * slot[at])) & (BINS - 1)) > last[at]
        at = 2 * (np.cumsum(split) - 1)[at] + goes_right
        classes, keys, depth = _interleaved(left[split], right[split]), child_keys(keys[parents]), depth - 1
    return np.concatenate(levels)


def placed(nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The leaf of a growing tree at which each row stands."""
    at = np.zeros(len(codes), np.int64)
    while (moving := nodes["slot"][at] >= 0).any():
        node = nodes[at]
        right = ((codes >> (BIN_BITS * np.maximum(node["slot"], 0).astype(np.int64))) & (BINS - 1)) > node["bin"]
        at = np.where(moving, node["left"] + right, at)
    return at


def joined(top: np.ndarray, pieces: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """A whole tree: each piece's root takes the place of its leaf in ``top``, and its other nodes follow."""
    parts, end = [top.copy()], len(top)
    for place, piece in pieces:
        moved = piece.copy()
        moved["left"] += end - 1
        parts[0][place] = moved[0]
        parts.append(moved[1:])
        end += len(moved) - 1
    return np.concatenate(parts)


def packed(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of 8 bytes for scoring, and the leaf values.

    Leaves with equal values are one node and come first.  A node holds its slot's
    place in the row's code, the last bin that goes left, and both children.
    """
    leaf = nodes["slot"] < 0
    values, which = np.unique(nodes["value"][leaf], return_inverse=True)
    number = np.empty(len(nodes), np.int64)
    number[leaf] = which
    number[~leaf] = len(values) + np.arange(len(nodes) - len(which))
    inner = nodes[~leaf]
    if len(values) + len(inner) > _REF:
        raise ValueError(f"a tree has more than {_REF} nodes")
    own = np.arange(len(values))
    left, right = (np.concatenate([own, number[inner["left"] + side]]) for side in (0, 1))
    place = np.concatenate([0 * own, BIN_BITS * inner["slot"].astype(np.int64)])
    last = np.concatenate([0 * own, inner["bin"].astype(np.int64)])
    return place | last << 6 | left << 11 | right << (11 + _REF_BITS), values


def leaf_values(nodes: np.ndarray, values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row reaches."""
    n_leaves = len(values)
    found = np.zeros(len(codes), np.int64)
    if len(nodes) > n_leaves:
        rows, at = np.arange(len(codes)), np.full(len(codes), n_leaves)
        while len(rows):
            for _ in range(4):  # a leaf leads to itself
                node = nodes[at]
                right = ((codes >> (node & 63)) & (BINS - 1)) > ((node >> 6) & (BINS - 1))
                at = (node >> (11 + _REF_BITS * right)) & _REF
            found[rows] = at
            moving = at >= n_leaves
            rows, at, codes = rows[moving], at[moving], codes[moving]
    return values[found]


def bin_limits(rows: DataFrame, features_col: str) -> list[np.ndarray]:
    """Up to 31 limits per feature slot: evenly spaced percentiles, without the largest value."""
    found = percentiles(rows.select(vector_to_array(features_col).alias("v")), [k / (BINS - 1) for k in range(BINS)])
    return [np.unique([x for x in limits if x < limits[-1]]) for limits in found]


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    """The arrays of a batch's only column, one slot a row."""
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).T


def percentiles(values: DataFrame, shares: list[float]) -> list[list[float]]:
    """Exact percentiles of each slot of the arrays in the only column, interpolated between neighbouring values.

    Approximate percentiles cut each slot into ranges, whose rows are counted.  Only
    ranges that hold a wanted value are then looked into, each in a group of its own.
    """
    first = values.first()
    if first is None:
        raise ValueError("no rows to learn from")
    slots, column = range(len(first[0])), F.col(values.columns[0])
    grid = F.array(*[F.lit(k / RANGES) for k in range(1, RANGES)])
    edges = [np.unique(x) for x in values.agg(*[F.percentile_approx(column[i], grid).alias(str(i)) for i in slots]).first()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(edges), RANGES), np.int64)
        for batch in batches:
            for i, x in enumerate(_columns(batch)):
                counts[i] += np.bincount(np.searchsorted(edges[i], x), minlength=RANGES)
        slot, part = counts.nonzero()
        yield pa.RecordBatch.from_pydict({"slot": slot.astype(np.int32), "part": part.astype(np.int32), "n": counts[slot, part]})

    sizes = np.zeros((len(edges), RANGES), np.int64)
    counts = values.mapInArrow(count, "slot int, part int, n long").groupBy("slot", "part").agg(F.sum("n").alias("n"))
    for slot, part, n in counts.collect():  # at most RANGES rows a slot
        sizes[slot, part] = n
    ends = sizes.cumsum(axis=1)
    places = [(int(ends[0, -1]) - 1) * share for share in shares]
    ranks = np.unique([f(place) for place in places for f in (math.floor, math.ceil)])
    parts = [np.searchsorted(x, ranks, side="right") for x in ends]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, x in enumerate(_columns(batch)):
                part = np.searchsorted(edges[i], x).astype(np.int32)
                keep = np.isin(part, parts[i])
                yield pa.RecordBatch.from_pydict({"slot": np.full(keep.sum(), i, np.int32), "part": part[keep], "x": x[keep]})

    counted = values.mapInArrow(pick, "slot int, part int, x double").groupBy("slot", "part", "x").agg(F.count(F.lit(1)).alias("n"))

    def look_up(table: pa.Table) -> pa.Table:
        slot, part = table["slot"][0].as_py(), table["part"][0].as_py()
        table = table.sort_by("x")
        wanted = ranks[parts[slot] == part]
        before = ends[slot, part] - sizes[slot, part]
        at = np.searchsorted(np.cumsum(table["n"].to_numpy()), wanted - before, side="right")
        return pa.table({"slot": pa.array([slot] * len(wanted), pa.int32()), "rank": wanted, "x": table["x"].to_numpy()[at]})

    looked_up = counted.groupBy("slot", "part").applyInArrow(look_up, "slot int, rank long, x double")
    found = {(slot, rank): x for slot, rank, x in looked_up.collect()}  # at most two rows a percentile and slot

    def between(slot: int, place: float) -> float:
        low, high = math.floor(place), math.ceil(place)
        a, b = found[slot, low], found[slot, high]
        return a if a == b else (high - place) * a + (place - low) * b

    return [[between(slot, place) for place in places] for slot in slots]


def row_code(features_col: str, limits: list[np.ndarray]) -> Column:
    """The bins of all feature slots in one number."""

    @F.arrow_udf("long")
    def code(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), len(limits))
        bins = [np.searchsorted(x, values[:, i]) << (BIN_BITS * i) for i, x in enumerate(limits)]
        return pa.array(np.sum(bins, axis=0, dtype=np.int64))

    return code(vector_to_array(features_col))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and counts of many rows at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= DEALT_ROWS:
            yield tuple(pa.Table.from_batches(held)[c].to_numpy() for c in ("code", "n"))
            held, n = [], 0
    if n:
        yield tuple(pa.Table.from_batches(held)[c].to_numpy() for c in ("code", "n"))


class Forest(Estimator):
    """Trees with 32 bins and Gini impurity for labels 0 and 1.

    With ``bootstrap``, every tree draws its own rows, and each node tries a random
    subset of feature slots (the square root of their number, rounded up).  Otherwise all count.
    """

    def __init__(self, features_col: str, label_col: str, trees: int, depth: int, seed: int, bootstrap: bool = True):
        super().__init__()
        self.features_col, self.label_col = features_col, label_col
        self.trees, self.depth, self.seed, self.bootstrap = trees, depth, seed, bootstrap

    def _fit(self, dataset: DataFrame) -> ForestModel:
        spark = dataset.sparkSession
        limits = bin_limits(dataset, self.features_col)
        slots = len(limits)
        if BIN_BITS * slots > 60:
            raise ValueError("at most 12 feature slots fit into a row's code")
        tried = math.ceil(math.sqrt(slots)) if self.bootstrap else slots
        label = F.shiftleft(F.col(self.label_col).cast("long"), BIN_BITS * slots)
        coded = dataset.select((row_code(self.features_col, limits) + label).alias("code"))
        cores = spark.sparkContext.defaultParallelism
        parts = max(cores, dataset.rdd.getNumPartitions())
        codes = coded.groupBy("code").agg(F.count(F.lit(1)).alias("n")).repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tops, places = self._tops(codes, slots, tried)
            trees = workspace.checkpointed(self._grow(codes, tops, places, slots, tried, cores))
        finally:
            codes.unpersist()
        return ForestModel(trees, limits, self.features_col)

    def _weights(self, codes: np.ndarray, counts: np.ndarray, tree: int) -> np.ndarray:
        return bootstrap_weights(codes, counts, tree_key(self.seed, tree)) if self.bootstrap else counts

    def _tops(self, codes: DataFrame, slots: int, tried: int) -> tuple[list[np.ndarray], list[dict[int, tuple]]]:
        """Each tree down to its pieces, and the pieces' places there with their keys and depths."""
        root = np.array([(-1, 0, 0, 0)], NODE)
        tops = [root] * self.trees
        places = [{0: (tree_key(self.seed, tree), 0)} for tree in range(self.trees)]
        large = {(tree, 0) for tree in range(self.trees)} if codes.count() > PIECE_ROWS else set()
        while large:
            splits = self._split_large(codes, tops, places, large, slots, tried)
            large = set()
            for s in splits:
                key, depth = places[s.tree].pop(s.node)
                top = tops[s.tree].copy()
                top["value"][s.node] = s.value
                if s.slot >= 0:
                    top[s.node] = (s.slot, s.bin, len(top), s.value)
                    for side, (child, n_rows) in enumerate(zip(child_keys(key), (s.n_left, s.n_right), strict=True)):
                        places[s.tree][len(top) + side] = (np.array([child]), depth + 1)
                        if n_rows > PIECE_ROWS and depth + 1 < self.depth:
                            large.add((s.tree, len(top) + side))
                    top = np.concatenate([top, root, root])
                tops[s.tree] = top
        return tops, places

    def _split_large(self, codes, tops, places, large, slots: int, tried: int) -> list:
        """The best split of each large node; tasks count their rows, and the counts are added up."""
        nodes = {tree: sorted(n for t, n in large if t == tree) for tree in {t for t, _ in large}}
        options = {t: tried_slots(np.concatenate([places[t][n][0] for n in ns]), slots, tried) for t, ns in nodes.items()}
        weights_of = self._weights

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for code, n in _blocks(batches):
                for tree, wanted in nodes.items():
                    weights = weights_of(code, n, tree)
                    number = np.full(len(tops[tree]), -1)
                    number[wanted] = np.arange(len(wanted))
                    at = number[placed(tops[tree], code)]
                    keep = (at >= 0) & (weights > 0)
                    args = at[keep], options[tree], slots
                    counts = class_counts(code[keep], weights[keep], *args)
                    rows = class_counts(code[keep], np.ones(keep.sum()), *args)
                    found = np.stack([counts, rows]).swapaxes(0, 1)
                    yield pa.RecordBatch.from_pydict(
                        {"tree": pa.array([tree] * len(wanted), pa.int32()), "node": pa.array(wanted, pa.int32()), "counts": [x.tobytes() for x in found]}
                    )

        def split(table: pa.Table) -> pa.Table:
            tree, node = table["tree"][0].as_py(), table["node"][0].as_py()
            counts = sum(np.frombuffer(x.as_py()) for x in table["counts"]).reshape(2, 1, tried, BINS, 2)
            some = options[tree][[nodes[tree].index(node)]]
            slot, last, left, right = best_splits(counts[0], some)
            rows = counts[1][0, np.flatnonzero(some[0] == slot[0])[0] if slot[0] >= 0 else 0].sum(axis=1)
            n_left = int(rows[: last[0] + 1].sum())
            classes = left[0] + right[0]
            found = (tree, node, int(slot[0]), int(last[0]), float(classes[1] / classes.sum()), n_left, int(rows.sum()) - n_left)
            return pa.table([[x] for x in found], schema=pa.schema(list(zip(names, kinds, strict=True))))

        names = ["tree", "node", "slot", "bin", "value", "n_left", "n_right"]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.int64()]
        counted = codes.mapInArrow(count, "tree int, node int, counts binary").groupBy("tree", "node")
        return counted.applyInArrow(split, "tree int, node int, slot int, bin int, value double, n_left long, n_right long").collect()

    def _grow(self, codes: DataFrame, tops, places, slots: int, tried: int, cores: int) -> DataFrame:
        """One row per tree: its packed nodes and leaf values."""
        max_depth, weights_of = self.depth, self._weights

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for code, n in _blocks(batches):
                for tree, top in enumerate(tops):
                    weights = weights_of(code, n, tree)
                    drawn = weights > 0
                    rows, weights = code[drawn], weights[drawn].astype(np.uint32)
                    at = placed(top, rows)
                    order = np.argsort(at)
                    rows, weights, at = rows[order], weights[order], at[order]
                    wanted = sorted(places[tree])
                    ends = [np.searchsorted(at, wanted, side) for side in ("left", "right")]
                    found = [(p, rows[a:b].tobytes(), weights[a:b].tobytes()) for p, a, b in zip(wanted, *ends, strict=True) if b > a]
                    if found:
                        place, held, drawn_rows = zip(*found, strict=True)
                        yield pa.RecordBatch.from_pydict(
                            {"tree": pa.array([tree] * len(place), pa.int32()), "place": pa.array(place, pa.int32()), "codes": held, "weights": drawn_rows}
                        )

        def grow(table: pa.Table) -> pa.Table:
            tree, place = table["tree"][0].as_py(), table["place"][0].as_py()
            rows, weights = (
                np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[c]]) for c, kind in (("codes", np.int64), ("weights", np.uint32))
            )
            key, depth = places[tree][place]
            nodes = grown(rows, weights.astype(float), key, max_depth - depth, slots, tried)
            return pa.table({"tree": table["tree"][:1], "place": table["place"][:1], "nodes": [nodes.tobytes()]})

        def join(table: pa.Table) -> pa.Table:
            tree = table["tree"][0].as_py()
            pieces = sorted(zip(table["place"].to_pylist(), table["nodes"].to_pylist(), strict=True))
            nodes, values = packed(joined(tops[tree], [(p, np.frombuffer(x, NODE)) for p, x in pieces]))
            return pa.table({"tree": table["tree"][:1], "nodes": [nodes.tobytes()], "leaves": [values.tobytes()]})

        n_pieces = sum(map(len, places))
        # Enough tasks that cores stay busy, though some get more pieces than others.
        tasks = max(1, min(n_pieces, max(16 * cores, n_pieces // 50)))
        dealt = codes.mapInArrow(deal, "tree int, place int, codes binary, weights binary").repartition(tasks, "tree", "place")
        pieces = dealt.groupBy("tree", "place").applyInArrow(grow, "tree int, place int, nodes binary")
        trees = pieces.groupBy("tree").applyInArrow(join, "tree int, nodes binary, leaves binary")
        # Trees that are whole without a piece, such as a single large leaf.
        whole = [(tree, *(bytearray(x.tobytes()) for x in packed(top))) for tree, top in enumerate(tops) if not places[tree]]
        return trees.union(codes.sparkSession.createDataFrame(whole, trees.schema)) if whole else trees


class ForestModel(Model, MLWritable, MLReadable):
    """Adds ``probability`` (of labels 0 and 1, the mean over all trees) and ``prediction``."""

    def __init__(self, trees: DataFrame, limits: list[np.ndarray], features_col: str):
        super().__init__()
        self.trees, self.limits, self.features_col = trees, limits, features_col
        self._shared: list | None = None

    def _share(self) -> list:
        """The trees as broadcast variables, read and sent some at a time."""
        if self._shared is None:
            context, shared, some, size = self.trees.sparkSession.sparkContext, [], [], 0
            for tree, nodes, leaves in self.trees.toLocalIterator():
                some.append((tree, np.frombuffer(nodes, np.int64), np.frombuffer(leaves, np.float32)))
                size += len(nodes)
                if size >= SHARED_BYTES:
                    shared.append(context.broadcast(some))
                    some, size = [], 0
            self._shared = [*shared, context.broadcast(some)]
        return self._shared

    def release(self) -> None:
        """Free the memory that scoring took, once no result is pending; later scoring takes it anew."""
        for part in self._shared or []:
            part.destroy()
        self._shared = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = self._share()

        @F.arrow_udf("double")
        def sick_share(codes: pa.Array) -> pa.Array:
            rows = codes.to_numpy(zero_copy_only=False)
            # In the order of their numbers, as sums of fractions depend on it.
            trees = sorted((tree for part in shared for tree in part.value), key=lambda tree: tree[0])
            return pa.array(sum(leaf_values(*tree, rows).astype(float) for _, *tree in trees) / len(trees))

        # Spark repeats deterministic functions below each filter on their result; scoring once is enough.
        share = sick_share.asNondeterministic()(row_code(self.features_col, self.limits))
        scored = dataset.withColumn("_share", share)
        probability = array_to_vector(F.array(1 - F.col("_share"), F.col("_share")))
        return (
            scored.withColumn("probability", probability)
            .withColumn("prediction", (F.col("_share") > 0.5).cast("double"))
            .drop("_share")
        )

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ForestReader()


class ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        about = {"limits": [x.tolist() for x in self.model.limits], "features_col": self.model.features_col}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata=about)
        self.model.trees.write.parquet(f"{path}/trees")


class ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        spark = SparkSession.active()
        about = DefaultParamsReader.loadMetadata(path, spark)
        return ForestModel(spark.read.parquet(f"{path}/trees"), [np.array(x) for x in about["limits"]], about["features_col"])
