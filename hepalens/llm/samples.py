"""Bounded samples of labelled documents, to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def per_language_sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` documents of each ``lang`` (all of them where there are fewer).

    Membership follows a hash of doc_id, so it is the same in every run and
    costs no shuffle of texts.  Rows without a language or text are left out.
    """
    docs = docs.select("doc_id", "text", "lang")
    labelled = docs.where("lang is not null and text is not null")
    # One row per language: small by nature, whatever the number of documents, so texts are not shuffled.
    sizes = docs.where("lang is not null").groupBy("lang").agg(F.count("*").alias("_rows"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(_STEPS)) / F.lit(float(_STEPS))
    return labelled.join(F.broadcast(sizes), "lang").where(draw * F.col("_rows") < rows).select("doc_id", "text", "lang")
