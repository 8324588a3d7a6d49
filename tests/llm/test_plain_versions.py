"""Vectorised operators against plain versions that look at one text at a time, and empty tables."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from helpers import tables_dir
from hepalens.llm import languages, licences, near_vectors, pieces, quality, token_store

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain_notices(text):
    folded = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    found = [
        (k, label)
        for phrase, label in PHRASES.items()
        for k in range(len(words))
        if words[k : k + len(phrase.split())] == phrase.split()
    ]
    starts = [k for k, _ in found]
    labels = ",".join(sorted({label for _, label in found}))
    return len(words), len(found), min(starts, default=None), max(starts, default=None), labels


def test_licence_notices_equal_a_plain_search(spark, odd_docs):
    long_text = "word " * 200_000 + "MIT License"
    made_up = spark.createDataFrame([(10**9, long_text), (10**9, long_text)], "doc_id long, text string")
    given = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    docs = given.unionByName(odd_docs.selectExpr("-1 - doc_id AS doc_id", "text")).unionByName(made_up)
    expected = sorted(((r.doc_id, *plain_notices(r.text)) for r in docs.collect()), key=str)
    found = licences.scan_licences(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert sum(r[2] for r in expected) > 2


def plain_cosine(model, text, centroid):
    """Trigrams of lower-cased letters, each gap between words counting as one space."""
    flat = re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())
    size = languages.DIMENSIONS.bit_length() - 1
    counts = Counter(int.from_bytes(flat[k : k + 3], "big") * 2654435761 % 2**32 >> (32 - size) for k in range(len(flat) - 2))
    weights = {k: math.log1p(n) * model.idf[k] for k, n in counts.items()}
    length = math.sqrt(sum(w * w for w in weights.values())) or 1
    return sum(w * centroid[k] for k, w in weights.items()) / length


def test_languages_equal_a_plain_nearest_centroid(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet")
    model = languages.fit_languages(docs)
    texts = [r.text for r in docs.limit(40).collect() if r.text] + ["a", "ab 12 cd", "Été à Paris!"]
    names, cosines, _ = model.predict(pa.array(texts))
    for text, name, cosine in zip(texts, names, cosines, strict=True):
        plain = [plain_cosine(model, text, x) for x in model.centroids]
        assert cosine == pytest.approx(min(max(*plain, 0), 1), abs=1e-4)
        assert plain[model.languages.index(name)] > -1 and max(
            x for x, lang in zip(plain, model.languages, strict=True) if lang == name
        ) == pytest.approx(max(plain), abs=1e-4)


def test_divergence_equals_its_definition():
    draws = np.random.default_rng(5).random((6, 4))
    draws[0, 1] = draws[4, 1] = 0
    rows, references = quality.shares(draws[:4]), quality.shares(draws[4:])

    def distance(p, q):
        middle = [(a + b) / 2 for a, b in zip(p, q, strict=True)]
        parts = [sum(a * math.log2(a / m) for a, m in zip(x, middle, strict=True) if a) for x in (p, q)]
        return math.sqrt(sum(parts) / 2)

    expected = [min(distance(p, q) for q in references) for p in rows]
    assert quality.divergence(rows, references) == pytest.approx(expected)


def test_empty_tables_give_no_rows(spark, odd_docs, definition, scratch_dir):
    none = odd_docs.limit(0)
    assert pieces.encode_pieces(none, pieces.model_bytes()).count() == 0
    assert licences.scan_licences(none).count() == 0
    token_store.write_token_store(none, f"{scratch_dir}/store", definition, end_id=2)
    assert token_store.read_token_store(spark, f"{scratch_dir}/store").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_vectors(vectors).count() == 0
