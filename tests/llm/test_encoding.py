"""Encoders against the public libraries, and exact round trips."""

import functools
import itertools
import math
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hepalens.llm import packing, pieces, token_ids, token_store


@functools.cache
def library_tokenizer(definition):
    return Tokenizer.from_str(definition)


def expected_ids(definition, text, end_id):
    return [*library_tokenizer(definition).encode(text or "", add_special_tokens=False).ids, end_id]


def test_text_encoder_equals_the_library(definition):
    random.seed(1)
    texts = ["".join(random.choices("ab.,'1é \n\t ", k=random.randint(0, 30))) for _ in range(500)]
    ids, bounds = token_ids.TextEncoder(definition, 7).encode(pa.array([*texts, None]))
    for k, text in enumerate([*texts, None]):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == expected_ids(definition, text, 7), repr(text)


def test_special_tokens_in_texts_have_their_id(definition):
    texts = ["<|endoftext|>", "a<|endoftext|> b  <|endoftext|>", "<|endoftext>", "plain"]
    ids, bounds = token_ids.TextEncoder(definition, 7).encode(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert found == [expected_ids(definition, text, 7) for text in texts]
    assert found[0] == [50256, 7]


def test_a_small_word_memory_gives_the_same_ids(definition):
    encoder = token_ids.TextEncoder(definition, 0)
    texts = pa.array(["one two three", "two three four", "five one six", "one two"])
    whole = encoder.encode(texts)[0].tolist()
    encoder.memory.known_words = 2
    assert [encoder.encode(texts)[0].tolist() for _ in range(3)] == [whole] * 3


def test_token_store_round_trip(spark, odd_docs, definition, scratch_dir):
    token_store.write_token_store(odd_docs, f"{scratch_dir}/store", definition, end_id=2)
    found = token_store.read_token_store(spark, f"{scratch_dir}/store").orderBy("start").collect()
    texts = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    start = 0
    for row, doc in zip(found, texts, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.doc_id, row.start, ids) == (doc.doc_id, start, expected_ids(definition, doc.text, 2))
        start += row.n_tokens


def test_bits_can_be_read_from_any_place():
    ids = np.random.default_rng(3).integers(0, 5000, 999).astype(np.uint32)
    packed = token_store.pack_bits(ids, 13)
    assert len(packed) == math.ceil(999 * 13 / 8)
    for start, count in ((0, 999), (5, 1), (998, 1), (7, 500), (3, 0)):
        assert token_store.unpack_bits(packed, 13, start, count).tolist() == ids[start : start + count].tolist()


def test_pieces_are_powers_of_two_and_cover_each_document(odd_docs, definition):
    found = packing.packed_pieces(packing.pack_documents(odd_docs, definition, end_id=0, max_length=64)).collect()
    assert len({r.sequence_id for r in found}) == len(found)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and r.offset == 0 for r in found)
    for doc_id, rows in itertools.groupby(sorted(found, key=lambda r: (r.doc_id is None, r.doc_id, r.start)), lambda r: r.doc_id):
        ids = expected_ids(definition, odd_docs.where(F.col("doc_id").eqNullSafe(F.lit(doc_id))).first().text, 0)
        start = 0
        for row in rows:
            part = np.array(ids[start : start + row.length], "<u4").tobytes()
            assert (row.start, row.doc_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(part))
            start += row.length
        assert start == len(ids)


def test_pieces_equal_the_library_and_decode_back(odd_docs):
    model = pieces.model_bytes()
    coder = pieces.PieceCoder(model)
    rows = pieces.encode_pieces(odd_docs, model).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for row in rows:
        assert list(row.ids) == coder.vocabulary.processor.encode(texts[row.doc_id] or ""), repr(texts[row.doc_id])[:50]
        assert row.restored and row.n_pieces == len(row.ids)
    decoded = pieces.decode_pieces(pieces.encode_pieces(odd_docs, model), model).collect()
    assert {r.doc_id: r.text for r in decoded} == {k: t or "" for k, t in texts.items()}


def test_probabilities_give_the_best_of_all_segmentations():
    scores = {"a": -2.0, "b": -2.5, "c": -3.0, "ab": -3.1, "bc": -3.2, "abc": -6.0, "ca": -4.1}
    rule = pieces.ProbabilityRule(SimpleNamespace(scores=scores, longest=3))

    def best(word):
        if not word:
            return 0.0
        return max(scores[word[:n]] + best(word[n:]) for n in range(1, 4) if word[:n] in scores and len(word) >= n)

    words = {"".join(w) for n in range(1, 7) for w in itertools.product("abc", repeat=n)}
    for word, found in pieces.segment_words(words, rule):
        assert "".join(found) == word and math.isclose(sum(scores[p] for p in found), best(word))
