"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed byte trigrams of its
lower-cased letters.  Each language is described by a few centroids found by
clustering, since one average blurs different kinds of text.  A text goes to the
language of the centroid with the highest cosine; one that is far from all of
them is rejected.  How far is learned as well: short texts have lower cosines, so
each language has a least cosine per length, taken from documents that the
centroids were not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens.llm.arrays import byte_class, map_texts, short_runs, text_bytes
from hepalens.llm.checkpoints import checkpointed
from hepalens.llm.samples import per_language_sample

DIMENSIONS = 4096

#: Documents of each language that the centroids are fitted on.
FIT_ROWS = 600
CENTROIDS = 4

#: Documents of each language that tell how low the cosines of its texts get, and the share of them that may be lower.
CALIBRATION_ROWS = 300
REJECTED_SHARE = 0.01

#: Lengths in characters that these documents are also cut to, so that there are short texts of every language.
CUTS = [15 * 2**k for k in range(9)]

#: Texts are compared with those of the same number of trigrams, rounded down to a power of two up to 2 ** 12.
LENGTHS = 13

#: A language with fewer texts of a length goes by those of all languages.
LEAST_TEXTS = 50

#: A text with a lower cosine is rejected whatever its length.
LEAST_COSINE = 0.05

UNDETERMINED = "und"

_LETTERS = byte_class(bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)))
_SPACE = np.uint8(0x20)


def trigram_counts(column: pa.Array) -> np.ndarray:
    """Hashed trigram counts, one row per text; anything but letters counts as one space."""
    raw, bounds = text_bytes(pc.utf8_lower(column))
    letters = _LETTERS[raw]
    flat = np.where(letters, raw, _SPACE)
    kept = letters.copy()
    kept[1:] |= letters[:-1]  # the first of several spaces
    kept[bounds[:-1][bounds[:-1] < len(raw)]] = True
    row = np.repeat(np.arange(len(column)), np.diff(bounds))[kept]
    flat = flat[kept].astype(np.uint32)
    if len(flat) < 3:
        return np.zeros((len(column), DIMENSIONS), np.float32)
    code = (flat[:-2] << np.uint32(16)) | (flat[1:-1] << np.uint32(8)) | flat[2:]
    code = (code * np.uint32(2654435761)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
    whole = row[:-2] == row[2:]
    found = np.bincount(row[:-2][whole] * DIMENSIONS + code[whole], minlength=len(column) * DIMENSIONS)
    return found.reshape(len(column), DIMENSIONS).astype(np.float32)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1, or 0 for texts without a trigram."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def length_class(counts: np.ndarray) -> np.ndarray:
    """The binary logarithm of each text's number of trigrams, rounded down, from 0 to ``LENGTHS`` - 1."""
    return np.log2(np.clip(counts.sum(axis=1), 1, 2 ** (LENGTHS - 1))).astype(np.int64)


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length 1 from spherical k-means.

    It starts from vectors between the most and the least usual one.  Started from
    the least usual ones, it would give a centroid to a single text with a wrong label.
    """
    usual = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    count = min(count, len(vectors))
    centres = vectors[usual[(2 * np.arange(count) + 1) * len(vectors) // (2 * count)]]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) for k in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each), the language and least cosines by length of each, and the trigrams' weights."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and cosine of each text, and whether it is rejected; ``und`` and 0 for texts without letters."""
        counts = trigram_counts(column)
        has_letter = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column)), np.ones(len(column), bool)
        cosines = weighted(counts, self.idf) @ self.centroids.T
        best = np.argmax(cosines, axis=1)
        names = [self.languages[k] if known else UNDETERMINED for k, known in zip(best, has_letter, strict=True)]
        nearest = np.where(has_letter, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
        return names, nearest, nearest < self.least[best, length_class(counts)]


def fit_languages(labelled: DataFrame, rows: int = FIT_ROWS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn every ``lang`` of ``labelled`` (doc_id, text, lang) from about ``rows`` of its documents.

    Others, half as many by default, tell how low the cosines of its texts get.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "text"):
            vectors = [x.tobytes() for x in trigram_counts(run["text"])]
            yield pa.RecordBatch.from_arrays([run["lang"], pa.array(vectors, pa.binary())], names=["lang", "counts"])

    def stacked(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(table["counts"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)

    def spread(table: pa.Table) -> pa.Table:
        held = (stacked(table) > 0).sum(axis=0).astype(np.float32)
        return pa.table({"texts": pa.array([table.num_rows], pa.int64()), "held": pa.array([held.tobytes()], pa.binary())})

    # The sample and what comes of it are bounded by the number of languages.
    drawn = per_language_sample(labelled, rows + CALIBRATION_ROWS)
    place = F.pmod(F.xxhash64(F.lit("calibration"), F.col("doc_id")), F.lit(rows + CALIBRATION_ROWS))
    sample = checkpointed(
        map_texts(drawn.where(place < rows).select("text", "lang"), count, "lang string, counts binary")
    )
    held = sample.groupBy("lang").applyInArrow(spread, "texts long, held binary").collect()
    texts = sum(x["texts"] for x in held)
    frequency = sum((np.frombuffer(x["held"], np.float32) for x in held), np.zeros(DIMENSIONS, np.float32))
    idf = (np.log((1 + texts) / (1 + frequency)) + 1).astype(np.float32)

    def centres(table: pa.Table) -> pa.Table:
        found = cluster(weighted(stacked(table), idf), centroids)
        return pa.table(
            {
                "lang": pa.array([table["lang"][0].as_py()] * len(found), pa.string()),
                "centre": pa.array([x.astype(np.float32).tobytes() for x in found], pa.binary()),
            }
        )

    fitted = sorted(sample.groupBy("lang").applyInArrow(centres, "lang string, centre binary").collect())
    matrix = np.frombuffer(b"".join(x["centre"] for x in fitted), np.float32).reshape(-1, DIMENSIONS)
    anything = np.full((len(fitted), LENGTHS), LEAST_COSINE)
    model = LanguageModel([x["lang"] for x in fitted], matrix, idf, anything)
    return replace(model, least=least_cosines(drawn.where(place >= rows), model))


def least_cosines(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Per centroid and length, the cosine that all but ``REJECTED_SHARE`` of its language's texts reach.

    A length without enough texts in any language has the value of the next shorter one.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def cosines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "text"):
            size = pc.utf8_length(run["text"])
            for cut in [*CUTS, None]:
                texts = run if cut is None else run.filter(pc.greater(size, cut))
                column = texts["text"] if cut is None else pc.utf8_slice_codeunits(texts["text"], 0, cut)
                lengths = pa.array(length_class(trigram_counts(column)))
                found = pa.array(shared.value.predict(column)[1])
                yield pa.RecordBatch.from_arrays([texts["lang"], lengths, found], names=["lang", "length", "cosine"])

    found = map_texts(labelled.select("text", "lang"), cosines, "lang string, length long, cosine double")
    # A few values per language.
    lowest = found.rollup("length", "lang").agg(F.count("*").alias("texts"), F.percentile("cosine", F.lit(REJECTED_SHARE)).alias("least"))
    known = {(x["length"], x["lang"]): x["least"] for x in lowest.where(F.col("texts") >= LEAST_TEXTS).collect()}
    least = np.full((len(model.languages), LENGTHS), LEAST_COSINE)
    for row, lang in zip(least, model.languages, strict=True):
        for length in range(LENGTHS):
            shorter = row[max(length - 1, 0)]
            row[length] = max(known.get((length, lang), known.get((length, None), shorter)), LEAST_COSINE)
    return least


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its language, cosine and whether it is rejected.

    A null text and one without any letter is ``und`` with score 0, and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "text"):
            names, cosines, rejected = shared.value.predict(run["text"])
            yield pa.RecordBatch.from_arrays(
                [run["doc_id"], pa.array(names, pa.string()), pa.array(cosines), pa.array(rejected)],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), identify, schema)


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language is not rejected, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "text"):
            yield run.filter(pa.array(~shared.value.predict(run["text"])[2]))

    return map_texts(docs, keep, docs.schema)


def is_held_out():
    """True for the third of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a third is held out from fitting to measure accuracy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.where(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
