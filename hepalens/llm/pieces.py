"""SentencePiece encoding and decoding with one forward pass over all words that begin alike.

White space is marked, and a text is cut before each mark: no piece of the
vocabulary holds a mark after another character, so words can be encoded one by
one.  The distinct words of a batch are sorted, which is a depth-first walk through
their trie: each word keeps the forward scores of the prefix it shares with the
word before it and computes only the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens.llm.arrays import byte_class, distinct_sorted, map_texts, short_runs, text_bytes, word_positions
from hepalens.llm.word_memory import WordMemory
from hepalens.llm.worker_models import worker_model

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"

#: Characters that words are cut at: no piece joins them to others.
_CUTS = byte_class(b" \n")


class Vocabulary:
    """Pieces with their scores and the text form of a SentencePiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        texts = [self.processor.id_to_piece(i) for i in range(size)]
        special = [
            self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_unused(i)
            for i in range(size)
        ]
        self.byte_ids = {int(texts[i][3:-1], 16): i for i in range(size) if self.processor.is_byte(i)}
        self.ids = {t: i for i, t in enumerate(texts) if not special[i] and not self.processor.is_byte(i)}
        self.scores = {t: self.processor.get_score(i) for t, i in self.ids.items()}
        self.unknown = self.processor.unk_id()
        self.longest = max(map(len, self.ids), default=1)
        self.outputs = [b"" if special[i] else t.replace(MARK, " ").encode() for i, t in enumerate(texts)]
        for byte, i in self.byte_ids.items():
            self.outputs[i] = bytes([byte])
        # Merges are learnt one after another, so their scores are whole numbers; probabilities are not.
        self.by_merges = all(float(x).is_integer() for x in self.scores.values())
        if any(MARK in t.lstrip(MARK) or "\n" in t[1:] or "\n" in t[:-1] for t in self.ids):
            raise ValueError("a piece spans several words")

    def normal(self, text: str | None) -> str:
        """The text as the model sees it, with spaces in place of their marks."""
        return self.processor.normalize(text).replace(MARK, " ") if text else ""

    def fallback(self, character: str) -> list[int]:
        """Ids of a character that is no piece: its bytes, or the unknown id."""
        return [self.byte_ids[b] for b in character.encode()] if self.byte_ids else [self.unknown]


class MergeRule:
    """Forward step for vocabularies of merges.

    The segmentation of a prefix extends that of a shorter one by one piece, and
    exactly one piece can follow: the one that merging would not have joined
    otherwise with the piece before it.  A prefix's state is its last piece.
    """

    start = ""

    def __init__(self, vocabulary: Vocabulary):
        self.scores = vocabulary.scores
        self.longest = vocabulary.longest
        self.follow: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Join the best-scoring neighbours, leftmost first, until none make a piece."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self.scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        key = (before, piece)
        if (known := self.follow.get(key)) is None:
            if len(self.follow) > 2_000_000:
                self.follow.clear()
            known = self.follow[key] = self.merged(before + piece) == [before, piece]
        return known

    def extend(self, word: str, end: int, states: list[str]) -> str:
        scores, follow = self.scores, self.follow
        for start in range(max(0, end - self.longest), end):
            piece = word[start:end]
            if piece in scores and (
                not start or follow.get((states[start], piece)) or self.may_follow(states[start], piece)
            ):
                return piece
        return word[end - 1]

    @staticmethod
    def last(state: str) -> str:
        return state


class ProbabilityRule:
    """Forward step for vocabularies of log probabilities: the best total score wins."""

    start = (0.0, "")

    def __init__(self, vocabulary: Vocabulary):
        self.scores = vocabulary.scores
        self.longest = vocabulary.longest
        self.unknown = min(self.scores.values(), default=0.0) - 10

    def extend(self, word: str, end: int, states: list[tuple[float, str]]) -> tuple[float, str]:
        best = (states[end - 1][0] + self.scores.get(word[end - 1], self.unknown), word[end - 1])
        for start in range(max(0, end - self.longest), end - 1):
            score = self.scores.get(word[start:end])
            if score is not None and states[start][0] + score > best[0]:
                best = (states[start][0] + score, word[start:end])
        return best

    @staticmethod
    def last(state: tuple[float, str]) -> str:
        return state[1]


def segment_words(words: Iterable[str], rule) -> Iterator[tuple[str, list[str]]]:
    """Each distinct word, in sorted order, with its pieces."""
    before, states = "", [rule.start]
    for word in sorted(words):
        shared = len(os.path.commonprefix((before, word)))
        del states[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            states.append(rule.extend(word, end, states))
        pieces, end = [], len(word)
        while end:
            pieces.append(rule.last(states[end]))
            end -= len(pieces[-1])
        yield word, pieces[::-1]
        before = word


class PieceCoder:
    """Encodes and decodes whole texts with the model's pieces."""

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        self.rule = (MergeRule if self.vocabulary.by_merges else ProbabilityRule)(self.vocabulary)
        self.memory = WordMemory(self._learn)

    def _learn(self, words: list[bytes]) -> list[list[int]]:
        marked = [word.decode().replace(" ", MARK) for word in words]
        ids = self.vocabulary.ids
        found = {}
        for word, pieces in segment_words(marked, self.rule):
            try:
                found[word] = [ids[piece] for piece in pieces]
            except KeyError:
                found[word] = [i for p in pieces for i in ([ids[p]] if p in ids else self.vocabulary.fallback(p))]
        return [found[word] for word in marked]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row and the bounds of each text's; none for a null or empty text."""
        raw, bounds = text_bytes(pa.array(map(self.vocabulary.normal, texts), pa.string()))
        starts, ends, first = word_positions(raw, bounds, ~_CUTS)
        # A word takes the spaces before it along; a line break stands alone.
        breaks = np.flatnonzero(raw == 0x0A)
        heads = distinct_sorted(np.concatenate([bounds[:-1][np.diff(bounds) > 0], ends, breaks, breaks + 1]))
        heads = heads[heads < len(raw)]
        ids, of_word = self.memory.encode(raw, heads, np.append(heads[1:], len(raw)))
        return ids, of_word[np.searchsorted(heads, bounds)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; the space that marks a text's start is left out."""
        text = b"".join(map(self.vocabulary.outputs.__getitem__, ids))
        return text[text.startswith(b" ") :].decode("utf-8", "replace")


def piece_coder(model: bytes) -> PieceCoder:
    """This worker's coder, kept between tasks."""
    return worker_model(("pieces", hash(model)), lambda: PieceCoder(model))


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its piece ids; a null or empty text has none.

    ``restored`` says whether decoding the ids gives the text back.  It does not
    where the model's normalisation changes characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(shared.value)
        for run in short_runs(batches, "text"):
            texts = run["text"].to_pylist()
            ids, bounds = coder.encode(texts)
            each = ids.tolist()
            same = [coder.decode(each[a:b]) == (t or "") for a, b, t in zip(bounds, bounds[1:], texts, strict=False)]
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [run["doc_id"], pa.array(np.diff(bounds)), lists, pa.array(same, pa.bool_())],
                names=["doc_id", "n_pieces", "ids", "restored"],
            )

    schema = "doc_id long, n_pieces long, ids array<int>, restored boolean"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), encode, schema, keeps_model=True)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """One row per row of ``encoded`` (doc_id, ids) with its text; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                run = batch.slice(first, 500)
                texts = [coder.decode(ids or []) for ids in run["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([run["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    ids = encoded.select(F.col("doc_id").cast("long"), "ids")
    return map_texts(ids, decode, "doc_id long, text string", keeps_model=True)


def model_bytes(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The SentencePiece model, read where the job starts and sent to its tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    return encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_bytes())
