"""Byte-level BPE ids of whole texts, with each distinct word encoded once per worker.

The vocabulary's split pattern never joins a word to the text before its space, so
a text's ids are those of its words in a row.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hepalens.llm.arrays import byte_class, distinct_sorted, text_bytes, word_positions
from hepalens.llm.word_memory import WordMemory
from hepalens.llm.worker_models import worker_model

TOKENIZER_FILE = "byte_bpe_50k.json"

_LETTERS = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(ord("A"), ord("Z") + 1))
_IS_LETTER = byte_class(_LETTERS)
_IS_SIGN = byte_class(bytes(set(range(0x21, 0x7F)) - set(_LETTERS) - set(b"0123456789")))

#: White space outside ASCII next to other white space: such a gap is one unit of the split pattern.
_WIDE = "\u0085   -     　"
_WIDE_GAP = f"[{_WIDE}][{_WIDE}\t-\r ]|[\t-\r ][{_WIDE}]"

#: Byte-level vocabularies spell each byte as a printable character: its own where it has one, else one from 256 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_SIGNS = {byte: 256 + k for k, byte in enumerate(x for x in range(256) if x not in _PRINTED)}
_SPACE_SIGN = chr(_BYTE_SIGNS[0x20])


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer's definition, read where the job starts and sent to its tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def vocabulary_size(definition: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).get_vocab_size()


def split_units(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts where the split pattern always cuts; returns the start and end of each unit.

    A word takes the single space before it along.  Of a longer gap, all but the
    last character are one unit, as is the gap that ends a text.
    """
    starts, ends, first = word_positions(raw, bounds)
    held = np.diff(first) > 0
    gap = np.append(0, ends[:-1])[: len(starts)]  # where the gap before each word starts
    gap[first[:-1][held]] = bounds[:-1][held]
    spaced = (starts > gap) & (raw[np.maximum(starts - 1, 0)] == 0x20)
    rest = starts - gap - spaced  # characters of the gap that the word does not take along
    last = bounds[:-1].copy()  # where the gap at each text's end starts
    last[held] = ends[first[1:][held] - 1]
    inner = np.flatnonzero(_IS_LETTER[raw[:-1]] & _IS_SIGN[raw[1:]]) + 1
    heads = [starts - spaced, gap[rest > 0], starts[(rest > 1) & ~spaced] - 1, last[last < bounds[1:]], inner]
    heads = distinct_sorted(np.concatenate(heads))
    return heads, np.append(heads[1:], bounds[-1])[: len(heads)]


class TextEncoder:
    """Encodes texts and ends each with ``end_id``.

    As in the library, the string of a special token within a text becomes its id.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.needs_whole = "|".join([_WIDE_GAP, *(f"\\Q{x}\\E" for x in special)])
        self.merges = self.tokenizer.model
        self.end_id = end_id
        self.memory = WordMemory(self._learn)

    def _learn(self, units: list[bytes]) -> list[list[int]]:
        merge, encode = self.merges.tokenize, self.tokenizer.encode
        found = []
        for unit in units:
            text = unit.decode()
            word = text[1:] if text[0] == " " else text
            if word.isalpha():  # one unit of the split pattern: straight to its merges
                spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_SIGNS)
                found.append([x.id for x in merge(_SPACE_SIGN + spelled if text[0] == " " else spelled)])
            else:
                found.append(encode(text, add_special_tokens=False).ids)
        return found

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text's ids; a null is an empty text."""
        apart = pc.fill_null(pc.match_substring_regex(column, self.needs_whole), False)
        whole = np.flatnonzero(apart.to_numpy(zero_copy_only=False))
        raw, bounds = text_bytes(pc.if_else(apart, "", column) if len(whole) else column)
        starts, ends = split_units(raw, bounds)
        ids, of_unit = self.memory.encode(raw, starts, ends)
        of_text = of_unit[np.searchsorted(starts, bounds)]
        # An end id after each text, and the ids of texts encoded as a whole.
        ids, of_text = np.insert(ids, of_text[1:], self.end_id), of_text + np.arange(len(of_text))
        if len(whole):
            parts = np.split(ids, of_text[1:-1])
            for k in whole:
                found = self.tokenizer.encode(column[int(k)].as_py(), add_special_tokens=False).ids
                parts[k] = np.array([*found, self.end_id])
            ids = np.concatenate(parts)
            of_text = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        return ids.astype(np.uint32), of_text


def encoder(definition: str, end_id: int) -> TextEncoder:
    """This worker's encoder, kept between tasks."""
    return worker_model(("text", hash(definition), end_id), lambda: TextEncoder(definition, end_id))
