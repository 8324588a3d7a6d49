"""Scans and filters against plain restatements, and accuracy on held-out rows."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from helpers import tables_dir
from pyspark.sql import functions as F

from hepalens.llm import languages, licences, quality, urls
from hepalens.llm.arrays import text_bytes


def test_licence_expressions():
    assert licences.to_postfix("MIT OR GPL-2.0-only WITH Classpath-exception-2.0 AND ISC") == [
        "mit", "gpl-2.0-only", "classpath-exception-2.0", "with", "isc", "and", "or",
    ]
    both = licences.evaluate("(MIT OR GPL-3.0) AND Apache-2.0")
    assert both.families == {"mit", "gpl", "apache"} and both.permissive
    assert not licences.evaluate("MIT AND GPL-3.0").permissive
    for broken in ("", "AND MIT", "(MIT", "MIT OR", "MIT)"):
        with pytest.raises(ValueError):
            licences.evaluate(broken)


def test_licence_scan(spark):
    # Notices made up for the test.
    texts = [
        None,
        "The MIT License. mit-license, MIT\nLicense! GNU General Public License",
        "éMIT License",
        "SPDX-License-Identifier: MIT OR GPL-2.0-only\nx",
        "SPDX-License-Identifier: (",
    ]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.permissive) for r in rows]
    assert found == [
        (0, 0, None, None, "", "", None),
        (11, 4, 1, 7, "gpl,mit", "gpl,mit", None),
        (2, 0, None, None, "", "", None),
        (10, 0, None, None, "", "gpl,mit", True),
        (3, 0, None, None, "", "", None),
    ]
    assert rows[0].score == 0 and all(0 <= r.score <= 1 for r in rows)


def test_licence_notices_that_only_add_labels():
    scanner = licences.LicenceScanner(licences.NOTICES)
    # Notices made up for the test.
    for text, label in {
        "(c) 2020 A. Body. All rights reserved.": "reserved",
        "Under the Mozilla Public License, v. 2.0": "mpl",
        "GNU Lesser General Public License": "lgpl",
        "Creative Commons Attribution 4.0": "cc-by",
        "the BSD 3-Clause terms": "bsd",
        "CC0 1.0 Universal": "cc0",
    }.items():
        found = scanner.scan(text)
        assert found.others == {label} and not found.notices and not found.starts and found.score > 0
    both = scanner.scan("All rights reserved. MIT License")
    assert (both.starts, both.notices, both.others) == ([3], {"mit"}, {"reserved"})


def test_url_rules_and_model(spark):
    # Addresses made up for the test.
    cases = {
        "https://EXAMPLE.com/en/x": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/x?q=/y": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/#top": ("a.net", "/es/", "net/es/", "block"),
        "http://shop.com?x": ("shop.com", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(cases)], "page_id long, url string")
    found = {r.page_id: r for r in urls.filter_urls(pages).collect()}
    for k, (host, path, rule, verdict) in enumerate(cases.values()):
        row = found[k]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict == (verdict or "allow")
    many = [(k, f"http://good{k % 50}.com/story/{k}") for k in range(400)] + [(k, f"http://casino{k % 50}.net/es/win{k}") for k in range(400, 800)]
    many += [(k, f"http://casino{k % 50}.org/es/win{k}") for k in range(800, 850)] + [(k, f"http://good{k % 50}.org/story/{k}") for k in range(850, 900)]
    verdicts = urls.filter_urls(spark.createDataFrame(many, "page_id long, url string")).where("rule is null")
    told = {(r.page_id < 850, r.verdict): r["count"] for r in verdicts.groupBy("page_id", "verdict").count().collect()}
    assert (False, "block") not in told and (True, "block") in told


def plain_log_likelihood(known, url, order=urls.ORDER):
    """Counts in dictionaries instead of hashed buckets."""
    contexts, pairs = Counter(), Counter()
    for x in known:
        for k in range(len(x)):
            for length in range(order + 1):
                context = x[max(0, k - length) : k]
                contexts[length, context] += 1
                pairs[length, context, x[k]] += 1
    kinds = Counter((length, context) for length, context, _ in pairs)
    total = 0.0
    for k in range(len(url)):
        chance = 1 / 256
        for length in range(order + 1):
            at = length, url[max(0, k - length) : k]
            chance = (pairs[*at, url[k]] + max(kinds[at], 1) * chance) / (contexts[at] + max(kinds[at], 1))
        total += math.log(chance)
    return total / max(len(url), 1)


def test_url_model_equals_plain_counting(monkeypatch):
    monkeypatch.setattr(urls, "BUCKETS", 1 << 22)  # so many that no two contexts share one
    known = ["blog.good/story/1", "good/story/22", "shop.good/", "x"]
    model = urls.MarkovModel.fit(*text_bytes(pa.array(known)))
    asked = ["good/story/3", "casino/win", "", "x"]
    found = model.log_likelihood(*text_bytes(pa.array(asked)))
    assert found == pytest.approx([plain_log_likelihood(known, x) for x in asked], abs=1e-4)


def test_good_pages_of_unseen_hosts_stay(spark):
    """Hosts and languages that no rule covers are judged by their spelling, not by what the rules ask for."""
    pages = spark.read.parquet(f"{tables_dir('sf0.1')}/pages.parquet")
    judged = urls.filter_urls(pages).where("rule is null")
    blocked = judged.groupBy(F.contains("host", F.lit("casino")).alias("bad")).agg(F.avg(F.expr("int(verdict = 'block')")).alias("share"))
    assert {r.bad: r.share for r in blocked.collect()}[False] < 0.15

    # Addresses made up for the test: accepted and rejected sites, of which some are left out of fitting.
    good = [f"http://news{k % 40}.com/story/{k}" for k in range(2000)]
    bad = [f"http://casino{k % 40}.net/es/win{k}" for k in range(2000)]
    asked = [f"http://news{k}.org/story/{k}" for k in range(100, 300)] + [f"http://casino{k}.org/win{k}" for k in range(100, 300)]
    rows = spark.createDataFrame(list(enumerate([*good, *bad, *asked])), "page_id long, url string")
    found = [r.verdict for r in urls.filter_urls(rows).where("rule is null").orderBy("page_id").collect()]
    assert found[:200].count("block") == 0
    assert found[200:].count("block") >= 150


def test_the_url_sample_is_bounded_before_it_is_collected(spark):
    rows = spark.range(20_000).selectExpr("id AS page_id", "'http://a' || id % 7 || '.com/' || if(id % 3 = 0, 'same', string(id)) AS url").repartition(20)
    judged = urls.with_rules(rows, urls.RULES)
    assert urls.known_urls(judged) is None  # nothing is rejected here
    spellings = judged.select("rule_verdict", "host", "spelling").distinct()
    counts = urls.spelling_counts(spellings)
    whole = spellings.agg(F.sum(F.octet_length("spelling"))).first()[0]
    # Every character counts once per context length, in a bounded number of rows.
    per_length = counts.groupBy("length").agg(F.sum("contexts"), F.sum("pairs"), F.count("*")).collect()
    assert len(per_length) == urls.ORDER + 1 and all(r[1] == r[2] == whole and r[3] <= urls.BUCKETS for r in per_length)
    assert {r[0]: r[3] for r in per_length}[0] < 50


def test_every_url_with_a_rule_counts(spark):
    """Both parts together hold every different URL, however many there are, and share no host."""
    # Addresses made up for the test.
    rows = spark.range(60_000).selectExpr("id AS page_id", "'http://a' || id % 97 || if(id % 2 = 0, '.com/', '.net/es/') || id AS url")
    learnt, held = urls.known_urls(urls.with_rules(rows.unionByName(rows), urls.RULES))
    assert learnt.count() + held.count() == 60_000
    assert held.join(learnt, ["rule_verdict", "host"], "left_semi").isEmpty() and not held.isEmpty()


def test_odd_urls(spark):
    odd = [None, "", "://", "http://", "http://a.com" + "/x" * 200_000, "http://é.com/ü", "http://a.com/", "http://a.com/"]
    rows = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(odd)], "page_id long, url string, host string, score string")
    found = urls.filter_urls(rows)
    assert found.count() == len(odd) and urls.filter_urls(rows.limit(0)).count() == 0
    assert {r.verdict for r in found.collect()} == {"allow"}


def plain_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    twice = {w for w in windows if windows.count(w) > 1}
    covered = {k + j for k, w in enumerate(windows) if w in twice for j in range(3)}
    kept = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(kept) - len(set(kept)), len(covered)


def test_quality_counts(spark, odd_docs):
    docs = odd_docs.where("doc_id <> 9 or doc_id is null").unionByName(
        spark.createDataFrame([(50, "a b c a b c\na b\na b\n[#] | é", None, None), (51, "x x x x", None, None)], odd_docs.schema)
    )
    found = quality.rate_quality(docs, quality.fit_references(docs)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        counted = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counted == plain_quality(texts[r.doc_id]), repr(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept)
    assert quality.keep_good_documents(docs, quality.fit_references(docs.limit(0))).columns == docs.columns


def test_quality_agrees_with_labels(spark):
    tables = tables_dir("sf0.1")
    rated = quality.document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    good = rated.where("quality = 1 and not base_failed")
    assert good.where("kept").count() >= 0.995 * good.count()
    short = rated.where("quality = 0 and not base_failed and n_words < 100")
    assert short.where("not kept").count() >= 0.9 * short.count() > 0
    bad = rated.where("quality = 0")
    assert bad.where("not kept").count() >= 0.7 * bad.count()


def test_references_cover_all_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.1')}/documents.parquet").where("lang = 'de'")
    references = quality.fit_references(docs)
    found = quality.measure(docs.select("text").toArrow()["text"].combine_chunks(), references.words)
    good = ~quality.fails_base(found)
    assert good.sum() > 1000 and len(references.words) == quality.COMMON_WORDS
    assert references.classes[0] == pytest.approx(quality.shares(found["classes"][good]).mean(axis=0))
    assert references.common[0] == pytest.approx(quality.shares(found["common"][good]).mean(axis=0))


def test_texts_without_common_words_are_dropped(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.1')}/documents.parquet")
    # Rare words in random order, made up for the test from words that the documents hold once.
    words = docs.where("lang = 'en'").select(F.explode(F.split("text", r"\s+")).alias("word")).groupBy("word").count()
    rare = [r.word for r in words.where("count = 1 and word rlike '^[a-z]{4,12}$'").orderBy(F.xxhash64("word")).limit(300).collect()]
    salad = spark.createDataFrame([(1, " ".join(rare))], "doc_id long, text string")
    row = quality.rate_quality(salad, quality.fit_references(docs)).first()
    assert row.n_words == 300 and not row.base_failed and not row.kept


def test_languages_of_held_out_documents(spark):
    tables = tables_dir("sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, tables).where("held_out").join(docs.where("lang is not null"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_documents_in_an_unlearned_language_are_rejected(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.1')}/documents.parquet")
    for unlearned in ("de", "en", "es", "fr"):
        model = languages.fit_languages(docs.where(~languages.is_held_out() & (F.col("lang") != unlearned)))
        found = languages.identify_languages(docs.where(languages.is_held_out()), model).join(docs.select("doc_id", "lang"), "doc_id")
        shares = {r.other: r.share for r in found.groupBy((F.col("lang") == unlearned).alias("other")).agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
        assert shares[True] >= 0.95 and shares[False] <= 0.02, (unlearned, shares)


def test_odd_texts_have_a_defined_language(odd_docs):
    found = {r.doc_id: r for r in languages.identify_languages(odd_docs, languages.fit_languages(odd_docs)).collect()}
    assert {k for k, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 3}
    assert all(r.rejected and r.score == 0 for r in (found[k] for k in range(4)))
    nothing = languages.fit_languages(odd_docs.where(F.lit(False)))
    assert languages.keep_known_languages(odd_docs, nothing).count() == 0
