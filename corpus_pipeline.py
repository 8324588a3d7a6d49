"""A training corpus from raw documents: known languages, good text, no repeats, packed sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens.llm.languages import fit_languages, is_held_out, keep_known_languages
from hepalens.llm.lines import drop_repeated_lines
from hepalens.llm.near_documents import keep_one_of_each_group
from hepalens.llm.packing import pack_documents, packed_pieces
from hepalens.llm.quality import fit_references, keep_good_documents
from hepalens.llm.token_ids import tokenizer_json
from hepalens.workspace import fresh_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that labelled documents teach; those without letters go."""
    return keep_known_languages(docs, fit_languages(docs.where(~is_held_out())))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like ordinary text of their language."""
    return keep_good_documents(docs, fit_references(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in earlier ones; those of which no word is left go."""
    deduplicated = drop_repeated_lines(docs)
    left = deduplicated.where((F.col("n_dropped") == 0) | (F.col("n_dropped") < F.col("n_lines")))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id."""
    return keep_one_of_each_group(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 1024 tokens, one row per piece of a document."""
    return packed_pieces(pack_documents(docs, tokenizer_json(), end_id=0))


STAGES = [
    ("language identification", known_languages),
    ("quality rules", good_quality),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate documents", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, sf_dir, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
