"""Phrases compared with plain counting in Python."""

import re
from collections import Counter

import pytest

from helpers import tables_dir
from hepalens.llm.phrases import collocations


def counted(docs, least, most):
    counts, words = {}, Counter()
    for text, lang in docs:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for width in (1, 2, 3):
                of.update(tuple(found[k : k + width]) for k in range(len(found) - width + 1))
    rows = []
    for lang, of in counts.items():
        kept = []
        for gram, a in of.items():
            if len(gram) == 1 or a < least:
                continue
            if len(gram) == 2 and any(100 * b >= 50 * a for b in longest_around(of, gram, least)):
                continue
            cuts = [(1_000_000 * a * a // (of[gram[:k]] * of[gram[k:]]), k) for k in range(1, len(gram))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(gram).encode(), of[gram[:k]], of[gram[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(rows)


def longest_around(of, pair, least):
    if "around" not in of.__dict__:
        of.around = {}
        for gram, a in of.items():
            if len(gram) == 3 and a >= least:
                for part in {gram[:2], gram[1:]}:
                    of.around.setdefault(part, []).append(a)
    return of.around.get(pair, [])


def found(docs, **settings):
    return sorted(map(tuple, collocations(docs, **settings).collect()))


#: Texts made up for the tests: marks between words, upper case, white space of all kinds, repeats and a long text.
TEXTS = [
    ("New York City is big. New York City, new york", "en"),
    ("new york\tcity\x0bnew york city NEW YORK É é", "en"),
    ("a a a a a a", "en"),
    ("a a a b", None),
    ("a a a b", "und"),
    ("new york city", "fr"),
    (None, "en"),
    ("", None),
    (" .,;", "de"),
    ("x y z x y w x y " * 5000, "de"),
]


@pytest.mark.parametrize("least,id_bits", [(2, 63), (1, 63), (2, 4)])
def test_phrases_match_plain_counting(spark, least, id_bits):
    docs = spark.createDataFrame([(*row, "extra", 1) for row in TEXTS], "text string, lang string, word string, id int")
    assert found(docs, least=least, most=50, id_bits=id_bits) == counted(TEXTS, least, 50)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_phrases_of_documents(spark, tables):
    docs = spark.read.parquet(f"{tables_dir(tables)}/documents.parquet")
    rows = [(x["text"], x["lang"]) for x in docs.collect()]
    expected = counted(rows, 10, 2000)
    assert expected and found(docs) == expected


def test_no_documents_give_no_phrases(spark):
    assert found(spark.createDataFrame([], "text string, lang string")) == []
    assert found(spark.createDataFrame([(None, None)], "text string, lang string")) == []
