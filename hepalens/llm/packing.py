"""Fixed-length training sequences without padding: documents cut into power-of-two pieces.

A document of 2,600 tokens becomes pieces of 1024, 1024, 512, 32 and 8.  Every
piece is a sequence of its own, so no sequence holds two documents, and batches
are drawn from buckets of equal length.  A document's pieces depend on nothing
but the document, so the job is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens.llm.arrays import map_texts, short_runs
from hepalens.llm.token_ids import encoder, tokenizer_json

MAX_LENGTH = 1024

PIECES = """doc_id long, start long, length long, ids binary, doc_tokens long,
    sequence_id long, offset long"""


def piece_lengths(n_tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Lengths that add up to ``n_tokens``: full pieces, then the powers of two of the rest."""
    full, rest = divmod(n_tokens, max_length)
    return [max_length] * full + [1 << k for k in range(max_length.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(docs: DataFrame, definition: str, end_id: int, max_length: int = MAX_LENGTH) -> DataFrame:
    """One row per piece of ``docs`` (doc_id, text): its ids as little-endian unsigned 32-bit integers.

    ``max_length`` is a power of two.  Every document ends with ``end_id``; a null
    or empty text is that id alone.  ``length`` names the bucket of a piece:
    write the result partitioned by it to draw batches of equal length.
    Repeated rows are packed once each; other columns are left out.
    """
    if max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shared.value, end_id)
        task = TaskContext.get()
        sequence = (task.partitionId() if task else 0) << 40
        for run in short_runs(batches, "text"):
            ids, bounds = words.encode(run["text"])
            cuts = [piece_lengths(int(n), max_length) for n in np.diff(bounds)]
            of = np.repeat(np.arange(len(cuts)), [len(x) for x in cuts])
            lengths = np.array([n for x in cuts for n in x], np.int64)
            ends = np.cumsum(lengths)
            offsets = np.concatenate([[0], ends * 4]).astype(np.int64)
            binary = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    run["doc_id"].take(pa.array(of)),
                    pa.array(ends - lengths - bounds[of]),
                    pa.array(lengths),
                    binary.cast(pa.binary()),
                    pa.array(np.diff(bounds)[of]),
                    pa.array(sequence + np.arange(len(lengths))),
                    pa.array(np.zeros(len(lengths), np.int64)),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(lengths)

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), pack, PIECES, keeps_model=True)


def packed_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum before their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids"
    )


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as sequences of 1024 tokens or a smaller power of two, one row per piece."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return packed_pieces(pack_documents(docs, tokenizer_json(), end_id=0)).drop("ids")
