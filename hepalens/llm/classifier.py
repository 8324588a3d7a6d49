"""A quality classifier: boosted trees over statistics of each document.

The trees learn from a bounded sample of labelled documents; every whole text is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens.llm.arrays import (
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
from hepalens.llm.boosted_trees import Trees, fit_trees

#: Labelled documents that the trees learn from at most (about).
FIT_ROWS = 20_000

#: Scores from this one on count as good.
GOOD = 0.7

#: Kinds of bytes whose shares are measured; the rest, mostly letters beyond ASCII, comes last.
KINDS = [
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
    b"#*$%&|<>",
    b"@/\\_=+~^`[]{}",
]
_KIND = np.full(256, len(KINDS), np.int64)
for _k, _members in enumerate(KINDS):
    _KIND[np.frombuffer(_members, np.uint8)] = _k
_LETTER_OR_DIGIT = byte_class(b"".join(KINDS[:3])) | (np.arange(256) > 127)
_IN_LINE = ~byte_class(b"\n\r")
_TABLE = hash_table(fold_case=True)
_ROW = np.uint64(0x9E3779B97F4A7C15)


def _distinct_share(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The share of distinct values among those of each row; 1 for none."""
    _, example = np.unique(mix(hashes + row.astype(np.uint64) * _ROW), return_index=True)
    return _mean(np.bincount(row[example], minlength=rows), np.bincount(row, minlength=rows), 1.0)


def _mean(total: np.ndarray, count: np.ndarray, none: float = 0.0) -> np.ndarray:
    return np.where(count > 0, total / np.maximum(count, 1), none)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text: lengths, kinds of characters, and how much repeats."""
    raw, bounds = text_bytes(texts)
    rows = len(texts)
    of_byte = np.repeat(np.arange(rows), np.diff(bounds))
    kinds = np.bincount(of_byte * (len(KINDS) + 1) + _KIND[raw], minlength=rows * (len(KINDS) + 1)).reshape(rows, -1)
    starts, ends, first = word_positions(raw, bounds)
    n_words, of_word = np.diff(first), np.repeat(np.arange(rows), np.diff(first))
    hashes = word_hashes(raw, starts, ends, _TABLE)
    within = of_word[: max(len(of_word) - 2, 0)] == of_word[2:]
    lengths = ends - starts
    length = _mean(np.bincount(of_word, lengths, rows), n_words)
    # Characters of a word that are neither letters nor digits, such as marks glued to it.
    plain = np.concatenate([[0], np.cumsum(_LETTER_OR_DIGIT[raw])])
    letters = plain[ends] - plain[starts]
    line_starts, line_ends, first_line = word_positions(raw, bounds, _IN_LINE)
    n_lines, of_line = np.diff(first_line), np.repeat(np.arange(rows), np.diff(first_line))
    columns = [
        np.log1p(n_words),
        np.log1p(n_lines),
        _mean(n_words, n_lines),
        length,
        np.sqrt(np.maximum(_mean(np.bincount(of_word, lengths.astype(float) ** 2, rows), n_words) - length**2, 0)),
        _mean(np.bincount(of_word, letters == 0, rows), n_words),
        _mean(np.bincount(of_word, letters < lengths, rows), n_words),
        _mean(np.bincount(of_word, lengths - letters > 1, rows), n_words),
        _mean(np.bincount(of_word, letters <= 3, rows), n_words),
        _distinct_share(hashes, of_word, rows),
        _distinct_share(window_hashes(hashes, 3)[within], of_word[: len(within)][within], rows),
        _distinct_share(word_hashes(raw, line_starts, line_ends, _TABLE), of_line, rows),
    ]
    return np.column_stack([*columns, kinds / np.maximum(np.diff(bounds), 1)[:, None]])


def fit_classifier(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> Trees:
    """Trees fitted on about ``most`` of the ``docs`` (doc_id, text) with a ``quality`` of 0 or 1 in ``labels``.

    A hash of doc_id chooses them.  Labels of one document that disagree, and other values,
    are left out.  Without any labels every text scores 0.5.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)")
    steps = 1 << 30
    share = most / max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(steps)) < F.lit(share * steps))
    chosen = chosen.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
    # About ``most`` short rows, whatever the number of documents.
    chosen = F.broadcast(chosen.where("label = other").drop("other"))
    learned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "text"):
            found = pa.array(statistics(run["text"]).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([run["doc_id"], run["label"], found], names=["doc_id", "label", "found"])

    measured = map_texts(learned.select("doc_id", F.col("label").cast("long"), "text"), measure, "doc_id long, label long, found array<double>")
    # Documents that share an id count once, so that their number stays bounded.
    rows = measured.groupBy("doc_id").agg(F.min(F.struct("found", "label")).alias("row")).orderBy("doc_id").select("row.*").toPandas()
    found = np.array(rows["found"].tolist()).reshape(len(rows), -1 if len(rows) else statistics(pa.array([""])).shape[1])
    return fit_trees(found, rows["label"].to_numpy(np.float64))


def classify_quality(docs: DataFrame, trees: Trees, good: float = GOOD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its ``score`` from 0 to 1, and 1 if it reaches ``good``.

    A null text counts as an empty one, which has a score too.  Repeated rows are scored
    each, an empty table gives no rows, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "text"):
            found = shared.value.score(statistics(run["text"]))
            columns = [run["doc_id"], pa.array(found), pa.array((found >= good).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "predicted"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double, predicted int")


def is_held_out() -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document; a quarter is held out from fitting to measure accuracy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out())
    scores = classify_quality(docs, fit_classifier(docs, labels))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
