"""A compact store of token ids: fixed-width bit packing in blocks that can be read on their own.

Every id takes the fewest bits that hold the vocabulary.  A block holds whole
documents, in ascending doc_id order, and names their lengths, so token ``k`` of a
block lies at bit ``k * bits`` and any document is found without reading others.
Blocks are rows of a Parquet table, which any file system of the cluster can hold
and which a lost task writes anew without leaving half a file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hepalens.llm.arrays import map_texts, short_runs
from hepalens.llm.token_ids import encoder, tokenizer_json, vocabulary_size
from hepalens.workspace import fresh_dir

BLOCK_TOKENS = 65_536

BLOCKS = """shard int, block int, bits int, n_tokens long, doc_ids array<long>,
    doc_tokens array<long>, payload binary"""


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Each id's lowest ``bits`` bits in a row, lowest bit first."""
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack_bits(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on, reading only the bytes that hold them."""
    first, last = start * bits, (start + count) * bits
    held = np.frombuffer(payload, np.uint8)[first // 8 : (last + 7) // 8]
    flat = np.unpackbits(held, bitorder="little")[first % 8 :][: count * bits]
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = flat.reshape(count, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


def write_token_store(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    A null or empty text is stored as ``end_id`` alone.  Rows without a doc_id
    come first; repeated rows are stored once each.
    """
    bits = max(1, (max(vocabulary_size(definition) - 1, end_id)).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(shared.value, end_id)
        shard, block = TaskContext.get().partitionId(), 0
        for run in short_runs(batches, "text"):
            ids, bounds = words.encode(run["text"])
            doc_ids, row = run["doc_id"].to_pylist(), 0
            while row < len(doc_ids):
                end = int(np.searchsorted(bounds, bounds[row] + BLOCK_TOKENS, side="right")) - 1
                end = max(end, row + 1)
                held = ids[bounds[row] : bounds[end]]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([shard], pa.int32()),
                        "block": pa.array([block], pa.int32()),
                        "bits": pa.array([bits], pa.int32()),
                        "n_tokens": pa.array([len(held)], pa.int64()),
                        "doc_ids": pa.array([doc_ids[row:end]], pa.list_(pa.int64())),
                        "doc_tokens": pa.array([np.diff(bounds[row : end + 1])], pa.list_(pa.int64())),
                        "payload": pa.array([pack_bits(held, bits)], pa.binary()),
                    }
                )
                row, block = end, block + 1

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_texts(ordered, pack, BLOCKS, keeps_model=True).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start, n_tokens and its ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it in the store.
    """
    blocks = spark.read.parquet(path)
    # One row per written partition, so this running sum stays small at any size.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy("shard")) - F.col("held")
    shards = shards.select("shard", before.alias("shard_start"))
    sizes = blocks.select("shard", "block", "n_tokens")
    earlier = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")
    starts = (
        sizes.select("shard", "block", earlier.alias("block_start"))
        .join(shards, "shard")
        .select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start"))
    )

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_bits(row["payload"], row["bits"], 0, row["n_tokens"])
                lengths = np.array(row["doc_tokens"], np.int64)
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                offsets = (bounds * 4).astype(np.int64)
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + bounds[:-1]),
                        pa.array(lengths),
                        binary.cast(pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    located = blocks.join(starts, ["shard", "block"])
    return located.select("bits", "n_tokens", "doc_ids", "doc_tokens", "payload", "start").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary"
    )


def store_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids to a new token store and list what a reader finds there."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = fresh_dir(spark, sf_dir, "token_store")
    write_token_store(docs, path, tokenizer_json(), end_id=2)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
