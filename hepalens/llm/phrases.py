"""Phrases of two or three words that occur together more often than their parts explain.

N-grams are counted in counting quotient filters.  Each word has a 64-bit id, and the
ids of an n-gram are permuted invertibly into one evenly spread key.  The key's first
bytes (the quotient) name a slice of the filter; the slice keeps the rest of the key and
the other ids (the full remainder) in order, next to a counter.  So counts are exact,
and the filters of different tasks merge slice by slice.

Longer phrases are only counted where their shorter parts are frequent.  A bitmap of
fixed size tells a task which ones are; a bit that two of them share costs work, not
correctness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hepalens.llm.arrays import (
    byte_class,
    hash_table,
    map_texts,
    mix,
    short_runs,
    text_bytes,
    word_hashes,
    word_positions,
)
from hepalens.llm.checkpoints import checkpointed
from hepalens.llm.groups import by_group, groups_of

#: Phrases and their parts count from this many occurrences on.
LEAST_COUNT = 10

#: Phrases reported for each language.
PHRASES = 2000

#: N-grams that a task holds before it passes its filter on, and those of a merged slice at most.
TASK_GRAMS, SLICE_GRAMS = 2_000_000, 1 << 20

#: Size of the bitmap of frequent n-grams: 16 MB.
BITMAP_BITS = 27

_BREAKS = byte_class(b".,;:!?\n\x0b\x0c\r")
_IN_WORD = ~(_BREAKS | byte_class(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_TABLE = hash_table()
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Ids that several words would share, and the ids that each of them has instead.
Clashes = dict[int, dict[tuple[str, bytes], int]]


def _words(run: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, start and end of every word, and the index of each text's first word."""
    raw, bounds = text_bytes(run["text"])
    raw = _LOWER[raw]
    return raw, *word_positions(raw, bounds, _IN_WORD)


def _languages(run: pa.RecordBatch) -> tuple[list[str], np.ndarray]:
    """The distinct languages of a run, and the index of each row's."""
    encoded = run["lang"].dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy()


def _ids(hashes: np.ndarray, languages: list[str], which: np.ndarray, bits: int) -> np.ndarray:
    """Ids of words from their hashes and languages; the highest bit is free."""
    codes = [int.from_bytes(hashlib.sha1(x.encode()).digest()[:8], "little") for x in languages]
    return mix(hashes + np.array(codes, np.uint64)[which]) >> np.uint64(64 - bits)


def count_words(docs: DataFrame, id_bits: int = 63) -> DataFrame:
    """How often each word stands in the texts of each ``lang``, with its id."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "text"):
            raw, starts, ends, first = _words(run)
            languages, of_row = _languages(run)
            lengths = ends - starts
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            data = raw[np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])]
            offsets = pa.py_buffer(bounds.astype(np.int32))
            words = pa.StringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
            size = max(len(words.dictionary), 1)
            pairs = np.repeat(of_row, np.diff(first)).astype(np.int64) * size + words.indices.to_numpy()
            pairs, times = np.unique(pairs, return_counts=True)
            texts, bounds = text_bytes(words.dictionary)
            hashes = word_hashes(texts, bounds[:-1], bounds[1:], _TABLE)[pairs % size]
            columns = [
                pa.array(_ids(hashes, languages, pairs // size, id_bits).view(np.int64)),
                pa.array(languages, pa.string()).take(pa.array(pairs // size)),
                words.dictionary.take(pa.array(pairs % size)),
                pa.array(times),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "lang", "word", "times"])

    counts = map_texts(docs, count, "id long, lang string, word string, times long")
    return counts.groupBy("id", "lang", "word").agg(F.sum("times").alias("times"))


def distinct_ids(words: DataFrame) -> tuple[DataFrame, Clashes]:
    """``words`` with an id for each, and the ids that words would share.

    Hardly any words share one: about three pairs among ten thousand million words.
    They get numbers from the free half of the ids.
    """
    shared = words.groupBy("id").agg(F.count("*").alias("held")).where("held > 1").select("id")
    found = sorted(tuple(x) for x in words.join(shared, "id", "left_semi").select("id", "lang", "word").collect())
    if not found:
        return words, {}
    clashes: Clashes = {}
    for number, (old, lang, word) in enumerate(found):
        clashes.setdefault(old, {})[lang, word.encode()] = number - (1 << 63)
    renamed = [(clashes[old][lang, word.encode()], lang, word) for old, lang, word in found]
    new = words.sparkSession.createDataFrame(renamed, "new_id long, lang string, word string")
    chosen = F.coalesce("new_id", "id").alias("id")
    return words.join(new, ["lang", "word"], "left").select(chosen, "lang", "word", "times"), clashes


def permuted(words: list[np.ndarray]) -> np.ndarray:
    """One evenly spread key for each n-gram; with the later words, it gives back the first (``first_word``)."""
    return words[0] + _later(words[1:])


def first_word(keys: np.ndarray, later: list[np.ndarray]) -> np.ndarray:
    return keys - _later(later)


def _later(words: list[np.ndarray]) -> np.ndarray | np.uint64:
    found = np.uint64(0)
    for ids in words:
        found = mix(ids + _STEP + found)
    return found


def combined(columns: list[np.ndarray], times: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of ``columns`` in the order of the first one, with the sum of their ``times``."""
    if not len(times):
        return columns, times

    def ordered(order: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        rows = [x[order] for x in columns]
        changed = np.zeros(len(order) - 1, bool)
        for x in rows:
            changed |= x[1:] != x[:-1]
        return rows, changed, times[order]

    rows, changed, counts = ordered(np.argsort(columns[0]))
    if (changed & (rows[0][1:] == rows[0][:-1])).any():  # different n-grams with one key
        rows, changed, counts = ordered(np.lexsort(columns[::-1]))
    starts = np.flatnonzero(np.append(True, changed))
    return [x[starts] for x in rows], np.add.reduceat(counts, starts)


def filter_slices(columns: list[np.ndarray], times: np.ndarray, quotient_bytes: int) -> Iterator[pa.RecordBatch]:
    """A filter of distinct n-grams (their keys, then their later words), one row for each quotient."""
    keys = columns[0]
    digits = [keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, quotient_bytes:]]
    digits += [x.view(np.uint8).reshape(-1, 8) for x in columns[1:]]
    remainders = np.ascontiguousarray(np.hstack(digits))
    quotients = (keys >> np.uint64(64 - 8 * quotient_bytes)).astype(np.int64)
    cuts = np.concatenate([[0], np.flatnonzero(quotients[1:] != quotients[:-1]) + 1, [len(keys)]])
    # Few slices at a time, so that no batch is large.
    for part in range(0, len(cuts) - 1, 1 + len(cuts) // 16):
        held = cuts[part : part + 2 + len(cuts) // 16]
        rows = [(a, b) for a, b in zip(held[:-1], held[1:], strict=True)]
        names = pa.array(quotients[held[:-1]])
        packed = pa.array([remainders[a:b].tobytes() for a, b in rows], pa.binary())
        counters = pa.array([times[a:b].astype("<u4").tobytes() for a, b in rows], pa.binary())
        yield pa.RecordBatch.from_arrays([names, packed, counters], names=["quotient", "remainders", "times"])


def read_slice(rows: pa.RecordBatch, width: int, quotient_bytes: int) -> tuple[list[np.ndarray], np.ndarray]:
    """N-grams of ``width`` words and their counts from all rows of one quotient."""
    packed = np.frombuffer(b"".join(rows["remainders"].to_pylist()), np.uint8).reshape(-1, 8 * width - quotient_bytes)
    keys = np.zeros((len(packed), 8), np.uint8)
    keys[:, quotient_bytes:] = packed[:, : 8 - quotient_bytes]
    keys = keys.view(">u8")[:, 0].astype(np.uint64)
    keys |= np.uint64(rows["quotient"][0].as_py()) << np.uint64(64 - 8 * quotient_bytes)
    later = np.ascontiguousarray(packed[:, 8 - quotient_bytes :]).view(np.uint64)
    times = np.frombuffer(b"".join(rows["times"].to_pylist()), "<u4").astype(np.int64)
    return [keys, *(np.ascontiguousarray(later[:, k]) for k in range(width - 1))], times


def bitmap(keys: DataFrame) -> np.ndarray:
    """One bit for each place that a ``key`` falls on; never more than 16 MB."""
    place = F.shiftrightunsigned("key", 64 - BITMAP_BITS) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    found = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for part, bits in parts.collect():
        found[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys >> np.uint64(64 - BITMAP_BITS)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_phrases(
    docs: DataFrame, width: int, parts: np.ndarray, clashes: Clashes, quotient_bytes: int, least: int, id_bits: int = 63
) -> DataFrame:
    """Phrases of ``width`` words that occur ``least`` times: ids ``w0``, ``w1``..., ``key`` and ``times``.

    ``parts`` is the bitmap of frequent phrases that are one word shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast((parts, clashes))

    def grams(run: pa.RecordBatch) -> list[np.ndarray]:
        bits, clashing = shared.value
        raw, starts, ends, first = _words(run)
        languages, of_row = _languages(run)
        which = np.repeat(of_row, np.diff(first))
        ids = _ids(word_hashes(raw, starts, ends, _TABLE), languages, which, id_bits)
        if clashing:
            for k in np.flatnonzero(np.isin(ids, np.array(list(clashing), np.int64).view(np.uint64))).tolist():
                word = raw[starts[k] : ends[k]].tobytes()
                ids[k] = clashing[int(ids[k])][languages[which[k]], word] % (1 << 64)
        # Neighbours belong together if no mark and no end of a text stands between them.
        marks = np.cumsum(_BREAKS[raw])[starts]
        marks += np.repeat(np.arange(len(first) - 1), np.diff(first)) * (len(raw) + 1)
        count = max(len(ids) - width + 1, 0)
        together = marks[:count] == marks[width - 1 :]
        shorter = [ids[k : len(ids) - width + 2 + k] for k in range(width - 1)]
        frequent = _held(bits, permuted(shorter)) if count else np.zeros(1, bool)
        chosen = np.flatnonzero(together & frequent[:-1] & frequent[1:])
        words = [ids[chosen + k] for k in range(width)]
        return [permuted(words), *words[1:]]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def passed_on() -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(x) for x in zip(*held, strict=True)]
            held.clear()
            yield from filter_slices(*combined(columns, np.ones(len(columns[0]), np.int64)), quotient_bytes)

        for run in short_runs(batches, "text"):
            found = grams(run)
            if len(found[0]):
                held.append(found)
            if sum(len(x[0]) for x in held) >= TASK_GRAMS:
                yield from passed_on()
        if held:
            yield from passed_on()

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups_of(batches, "quotient"):
            (keys, *later), times = combined(*read_slice(rows, width, quotient_bytes))
            often = times >= least
            keys, later = keys[often], [x[often] for x in later]
            columns = [keys, first_word(keys, later), *later]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x.view(np.int64)) for x in columns), pa.array(times[often])],
                names=["key", *(f"w{k}" for k in range(width)), "times"],
            )

    filters = map_texts(docs, count, "quotient long, remainders binary, times binary")
    ids = ", ".join(f"w{k} long" for k in range(width))
    return by_group(filters, "quotient").mapInArrow(merge, f"key long, {ids}, times long")


def _score(a: str, left: str, right: str) -> Column:
    """floor(1,000,000 a² / (left right)), exact beyond 64 bits."""
    a, left, right = (F.col(x).cast("decimal(19,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES, id_bits: int = 63) -> DataFrame:
    """The ``most`` closest phrases of each language of ``docs`` (text, lang).

    Words end at spaces and tabs, phrases also at punctuation and line breaks; A-Z count as
    a-z.  A phrase that occurs ``a`` times, cut into parts that occur ``l`` and ``r`` times,
    scores floor(1,000,000 a² / (l r)) at its worst cut.  Phrases of two words are left
    out when at least half of their occurrences lie in one of three.

    Documents without a language form the language 'und'.  Null and empty texts have no
    words, repeated rows count each, other columns are not read, and an empty table gives
    no phrases.  ``id_bits`` below 63 make ids clash, to test that counts stay exact.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = checkpointed(count_words(docs, id_bits))
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    total = words.agg(F.sum("times")).first()[0] or 0
    quotient_bytes = 1
    while total >> (8 * quotient_bytes) > SLICE_GRAMS:
        quotient_bytes += 1
    words, clashes = distinct_ids(words)
    words = checkpointed(words.where(F.col("times") >= least))

    def frequent(width: int, shorter: DataFrame) -> DataFrame:
        return checkpointed(count_phrases(docs, width, bitmap(shorter), clashes, quotient_bytes, least, id_bits))

    pairs = frequent(2, words.select(F.col("id").alias("key")))
    triples = frequent(3, pairs)

    first = words.select(F.col("id").alias("w0"), "lang", F.col("word").alias("word0"), F.col("times").alias("l"))
    second = words.select(F.col("id").alias("w1"), F.col("word").alias("word1"), F.col("times").alias("r"))
    pairs = pairs.withColumnRenamed("times", "a").join(first, "w0").join(second, "w1")
    pairs = checkpointed(pairs.select("w0", "w1", "lang", "word0", "word1", "a", "l", "r"))

    inside = triples.select("w0", "w1", "times").union(triples.select("w1", "w2", "times"))
    inside = inside.groupBy("w0", "w1").agg(F.max("times").alias("longer"))
    free = pairs.join(inside, ["w0", "w1"], "left").where("longer is null or 100 * longer < 50 * a")
    of_two = free.select("lang", F.concat_ws(" ", "word0", "word1").alias("phrase"), "a", "l", "r", _score("a", "l", "r").alias("score"))

    head = pairs.select("w0", "w1", "lang", "word0", "word1", F.col("l").alias("l1"), F.col("a").alias("l2"))
    tail = pairs.select(
        F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("word1").alias("word2"), F.col("a").alias("r1"), F.col("r").alias("r2")
    )
    of_three = triples.withColumnRenamed("times", "a").join(head, ["w0", "w1"]).join(tail, ["w1", "w2"])
    cuts = [F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    phrase = F.concat_ws(" ", "word0", "word1", "word2").alias("phrase")
    of_three = of_three.select("lang", phrase, "a", F.least(*cuts).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = of_two.union(of_three).withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 closest phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
