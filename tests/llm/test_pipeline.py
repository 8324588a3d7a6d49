"""The whole pipeline on small tables."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from helpers import tables_dir


def test_every_stage_keeps_the_columns_and_tokens_give_the_texts_back(spark, definition):
    tables = tables_dir("sf0.01")
    documents = docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables)
        assert left.schema.names == documents.schema.names, name
        kept = left.cache()
        assert 0 < kept.count() <= docs.count(), name
        docs = kept
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    ids = {}
    for r in pieces.orderBy("doc_id", "start").collect():
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    decoder = Tokenizer.from_str(definition)
    assert {k: decoder.decode(x[:-1], skip_special_tokens=False) for k, x in ids.items()} == {r.doc_id: r.text for r in docs.collect()}


def test_no_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables_dir("sf0.001")).count() == 0
