"""Quality rules: how far a document's make-up is from ordinary text of its language.

A document is described by two histograms: classes of characters, and common
words.  Each language has a reference of both.  A document whose Jensen-Shannon
distance to the nearest reference is large, or that is too short or repeats
itself, is dropped.  So is one with few common words: how many there are and how
they are distributed is judged apart, since a text without any is no closer to or
farther from one language than another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hepalens.llm.arrays import (
    WHITE_SPACE,
    byte_class,
    hash_table,
    map_texts,
    mix,
    short_runs,
    text_bytes,
    window_hashes,
    word_hashes,
    word_positions,
)

#: The most frequent words of each language count as common.
COMMON_WORDS = 40

LEAST_WORDS = 50

#: Greatest distance (0 to 1) to the nearest reference, set well above those of documents that people labelled as good.
MOST_CLASS_DISTANCE = 0.3

#: The same among common words, by the least number of common words that it holds for: few words are never
#: distributed like many. Documents labelled as good reach 0.774, 0.720, 0.582 and 0.370.
MOST_WORD_DISTANCE = {0: 0.78, 16: 0.75, 48: 0.65, 128: 0.5}

#: Least share of common words, as a part of the reference's. Documents labelled as good have 0.46 or more.
LEAST_COMMON = 0.4

SYMBOLS = b"#*$%&|<>"
CLASSES = [
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    WHITE_SPACE,
    b".,;:!?'\"()-",
    SYMBOLS + b"+/=@[\\]^_`{}~",
    bytes(range(0xC2, 0xF5)),  # first bytes of all other characters
]

_CLASS_OF = np.full(256, len(CLASSES), np.int64)
for _k, _members in enumerate(CLASSES):
    _CLASS_OF[np.frombuffer(_members, np.uint8)] = _k
_CONTINUED = byte_class(bytes(range(0x80, 0xC0)))
_CLASS_OF[_CONTINUED] = len(CLASSES) + 1
_IS_SYMBOL = byte_class(SYMBOLS)
_TABLE = hash_table()


@dataclass(frozen=True)
class References:
    """Sorted hashes of the common words, and per language a histogram of classes and one of words."""

    words: np.ndarray
    classes: np.ndarray
    common: np.ndarray


def shares(counts: np.ndarray) -> np.ndarray:
    """Histogram rows that add up to 1; an empty row stays 0."""
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def divergence(rows: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, so 0 to 1) of each row to its nearest reference."""
    nearest = np.ones(len(rows))
    for reference in references:
        middle = (rows + reference) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            left = np.where(rows > 0, rows * np.log2(rows / middle), 0).sum(axis=1)
            right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
        nearest = np.minimum(nearest, np.sqrt(np.clip((left + right) / 2, 0, 1)))
    return nearest


def has_common_words(common: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each text has common words about as often and in such shares as some reference, and its distance.

    The last column of both counts all other words.
    """
    counts = common[:, :-1].sum(axis=1)
    share = counts / np.maximum(common.sum(axis=1), 1)
    steps = np.searchsorted(list(MOST_WORD_DISTANCE), counts, side="right") - 1
    limit = np.array(list(MOST_WORD_DISTANCE.values()))[steps]
    within = shares(common[:, :-1])
    usual, nearest = np.zeros(len(common), bool), np.ones(len(common))
    for reference in references:
        distance = divergence(within, shares_of_sums(reference[None, :-1]))
        usual |= (distance <= limit) & (share >= LEAST_COMMON * reference[:-1].sum())
        nearest = np.minimum(nearest, distance)
    return usual, nearest


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the words in windows of three that its text holds twice or more."""
    count = np.diff(first)
    row = np.repeat(np.arange(len(count)), count)
    windows = window_hashes(hashes, 3)
    at = np.flatnonzero(row[: len(windows)] == row[2:]) if len(windows) else np.empty(0, np.int64)
    keys = mix(windows[at] ^ mix(row[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys) + 1, bool)
    twice[1:-1] |= same
    twice[:-2] |= same
    covered = np.zeros(len(hashes) + 1, bool)
    found = at[order[twice[:-1]]]
    for k in range(3):
        covered[found + k] = True
    return np.bincount(row[covered[:-1]], minlength=len(count))


def measure(column: pa.Array, words: np.ndarray) -> dict[str, np.ndarray]:
    """Counts and histograms of each text; ``words`` are the sorted hashes of the common words."""
    raw, bounds = text_bytes(column)
    starts, ends, first = word_positions(raw, bounds)
    hashes = word_hashes(raw, starts, ends, _TABLE)
    rows, kinds = len(column), len(CLASSES) + 2
    row = np.repeat(np.arange(rows), np.diff(bounds))
    classes = np.bincount(row * kinds + _CLASS_OF[raw], minlength=rows * kinds).reshape(rows, kinds)
    n_words = np.diff(first)
    place = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
    known = words[place] == hashes if len(words) else np.zeros(len(hashes), bool)
    place = np.where(known, place, len(words))
    common = np.bincount(np.repeat(np.arange(rows), n_words) * (len(words) + 1) + place, minlength=rows * (len(words) + 1))
    return {
        "n_words": n_words,
        # Every character but white space is part of a word.
        "word_chars": classes[:, :-1].sum(axis=1) - classes[:, 3],
        "n_symbols": np.bincount(row[_IS_SYMBOL[raw]], minlength=rows),
        "n_dup_lines": np.array([repeated_lines(text) for text in column.to_pylist()], np.int64),
        "n_repeat_words": repeated_words(hashes, first),
        "classes": classes[:, :-1],
        "common": common.reshape(rows, -1),
    }


def fails_base(found: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or mostly repetition."""
    return (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > 50 * found["n_words"])


def judge(found: dict[str, np.ndarray], references: References) -> dict[str, np.ndarray]:
    """Distances to the references and the verdict."""
    failed = fails_base(found)
    of_classes = divergence(shares(found["classes"]), references.classes)
    usual, of_words = has_common_words(found["common"], references.common)
    unlike = (of_classes > MOST_CLASS_DISTANCE) | ~usual
    if not len(references.classes):
        unlike[:] = False
    return {"base_failed": failed, "class_distance": of_classes, "word_distance": of_words, "kept": ~failed & ~unlike}


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word (its hash) stands in the texts of each ``lang`` that pass the base rules."""
    for run in short_runs(batches, "text"):
        good = run.filter(pa.array(~fails_base(measure(run["text"], np.empty(0, np.uint64)))))
        for lang in good["lang"].unique():
            raw, bounds = text_bytes(good.filter(pc.equal(good["lang"], lang))["text"])
            starts, ends, _ = word_positions(raw, bounds)
            words, times = np.unique(word_hashes(raw, starts, ends, _TABLE), return_counts=True)
            columns = [pa.repeat(lang, len(words)), pa.array(words.view(np.int64)), pa.array(times, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "times"])


def fit_references(docs: DataFrame) -> References:
    """References of every ``lang`` from all of its documents that pass the base rules."""
    labelled = docs.where("lang is not null and text is not null").select("text", "lang")
    counts = map_texts(labelled, count_words, "lang string, word long, times long")
    counts = counts.groupBy("lang", "word").agg(F.sum("times").alias("times"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).select("word").distinct().collect()
    hashes = np.sort(np.array([x["word"] for x in top], np.int64).view(np.uint64))

    def histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for run in short_runs(batches, "text"):
            found = measure(run["text"], hashes)
            bins = np.hstack([shares(found["classes"]), shares(found["common"])])
            good = ~fails_base(found)
            for lang in run["lang"].unique():
                of_lang = pc.equal(run["lang"], lang).to_numpy(zero_copy_only=False)
                sums[lang.as_py()] = sums.get(lang.as_py(), 0) + bins[good & of_lang].sum(axis=0)
        columns = [pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "bins"])

    # One short row per language and task, and then one per language and bin.
    bins = map_texts(labelled, histograms, "lang string, bins array<double>").select("lang", F.posexplode("bins").alias("bin", "part"))
    kinds = len(CLASSES) + 1
    found: dict[str, np.ndarray] = {}
    for x in bins.groupBy("lang", "bin").agg(F.sum("part").alias("total")).collect():
        found.setdefault(x["lang"], np.zeros(kinds + len(hashes) + 1))[x["bin"]] = x["total"]
    rows = np.array([found[lang] for lang in sorted(found) if found[lang].any()]).reshape(-1, kinds + len(hashes) + 1)
    return References(hashes, shares_of_sums(rows[:, :kinds]), shares_of_sums(rows[:, kinds:]))


def shares_of_sums(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to add up to 1."""
    return rows / np.maximum(rows.sum(axis=1, keepdims=True), 1e-12)


QUALITY = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, class_distance double, word_distance double, kept boolean"""


def rate_quality(docs: DataFrame, references: References) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its counts, distances and verdict.

    A null text has no words and fails.  Without references (no labelled
    documents), the base rules alone decide.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)
    names = [part.split()[0] for part in QUALITY.split(",")]

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "text"):
            found = measure(run["text"], shared.value.words)
            found |= judge(found, shared.value)
            yield pa.RecordBatch.from_arrays([run["doc_id"], *(pa.array(found[x]) for x in names[1:])], names=names)

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), rate, QUALITY)


def keep_good_documents(docs: DataFrame, references: References) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(references)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "text"):
            found = measure(run["text"], shared.value.words)
            yield run.filter(pa.array(judge(found, shared.value)["kept"]))

    return map_texts(docs, keep, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return rate_quality(docs, fit_references(docs)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )
