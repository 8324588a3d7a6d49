"""A worker's memory of encoded words, looked up for a whole run of texts at once.

Running text repeats most words, so encoding each distinct word once is many
times faster than encoding every text anew.  Words are known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pandas as pd

from hepalens.llm.arrays import hash_table, word_hashes

#: Beyond this many words a worker forgets those it met once; its memory is bounded, not its result.
KNOWN_WORDS = 500_000

_TABLE = hash_table()


class WordMemory:
    """Ids of words; ``learn`` turns a list of distinct new words into lists of their ids."""

    def __init__(self, learn: Callable[[list[bytes]], list[list[int]]], known_words: int = KNOWN_WORDS):
        self.learn, self.known_words = learn, known_words
        self.hashes = np.empty(0, np.uint64)
        self.slots = np.empty(0, np.int64)
        self.met = np.empty(0, np.int64)
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.int32)

    def encode(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the bounds of each word's ids."""
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(1, np.int64)
        if len(self.hashes) > self.known_words:
            self._forget()
        which, distinct = pd.factorize(word_hashes(raw, starts, ends, _TABLE))
        order = np.argsort(distinct)
        distinct, rank = distinct[order], np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        which = rank[which]
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        held = place < len(self.hashes)
        known[held] = self.hashes[place[held]] == distinct[held]
        if not known.all():
            example = np.empty(len(distinct), np.int64)
            example[which] = np.arange(len(starts))
            example = example[~known]
            text = raw.tobytes()
            new = [text[s:e] for s, e in zip(starts[example].tolist(), ends[example].tolist(), strict=True)]
            self._store(distinct[~known], place[~known], self.learn(new))
            place = np.searchsorted(self.hashes, distinct)
        self.met[place] += np.bincount(which, minlength=len(distinct))
        slot = self.slots[place][which]
        first = self.bounds[slot]
        lengths = self.bounds[slot + 1] - first
        bounds = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(lengths, out=bounds[1:])
        return self.ids[np.repeat(first - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds

    def _store(self, hashes: np.ndarray, place: np.ndarray, found: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        slots = len(self.bounds) - 1 + np.arange(len(found))
        self.hashes = np.insert(self.hashes, place, hashes)
        self.slots = np.insert(self.slots, place, slots)
        self.met = np.insert(self.met, place, 0)
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
        new = np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))
        self.ids = np.concatenate([self.ids, new])

    def _forget(self) -> None:
        """Keep the words met at least twice, or none if those are most of them."""
        kept = self.met > 1
        if 2 * kept.sum() > self.known_words:
            kept[:] = False
        first, last = self.bounds[self.slots[kept]], self.bounds[self.slots[kept] + 1]
        lengths = last - first
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        self.ids = self.ids[np.repeat(first - bounds[:-1], lengths) + np.arange(bounds[-1])]
        self.hashes, self.met, self.bounds = self.hashes[kept], np.zeros(int(kept.sum()), np.int64), bounds
        self.slots = np.arange(len(self.hashes))
