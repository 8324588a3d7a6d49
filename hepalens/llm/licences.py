"""Licence scan: notice phrases and SPDX identifier tags in whole texts.

One Aho-Corasick automaton finds every phrase and every tag in a single pass.
The expression behind a tag, such as ``(MIT OR GPL-2.0-only) AND CC-BY-4.0``, is
brought into postfix order by the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens.llm.arrays import map_texts, short_runs

NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that add labels and certainty but are not counted or located.
OTHER_NOTICES = {
    "all rights reserved": "reserved",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc0": "cc0",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons license": "cc",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: The tag of an SPDX line as it reads between word separators.
TAG = "spdx license identifier"
_TAGGED = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9.+:-]+")

#: Families of SPDX identifiers by their first letters, lower-cased.
FAMILIES = {
    "agpl": "agpl",
    "apache": "apache",
    "bsd": "bsd",
    "cc-by": "cc-by",
    "cc0": "cc0",
    "gpl": "gpl",
    "isc": "isc",
    "lgpl": "lgpl",
    "mit": "mit",
    "mpl": "mpl",
    "unlicense": "unlicense",
}

#: Families whose works may be reused without conditions on the rest of a collection.
PERMISSIVE = frozenset({"apache", "bsd", "cc-by", "cc0", "isc", "mit", "unlicense"})

#: How sure a notice phrase and a readable tag make the scan that a text states its licence.
PHRASE_WEIGHT, TAG_WEIGHT = 0.6, 0.95

_BINDS = {"or": 1, "and": 2, "with": 3}

_NOT_A_WORD = bytes(set(range(128)) - set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_FOLD = bytes.maketrans(
    _NOT_A_WORD + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_NOT_A_WORD) + b"abcdefghijklmnopqrstuvwxyz"
)


@dataclass(frozen=True)
class Licensing:
    """What an expression comes to: the families it names and whether its terms allow free reuse."""

    families: frozenset[str]
    permissive: bool


def to_postfix(expression: str) -> list[str]:
    """Operands and operators in postfix order; ``ValueError`` if brackets or operators do not fit."""
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for symbol in _SYMBOL.findall(expression):
        word = symbol.lower()
        if word in _BINDS or word == ")":
            if operand_next:
                raise ValueError(f"{symbol!r} needs an identifier before it")
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS.get(word, 0):
                output.append(waiting.pop())
            if word != ")":
                waiting.append(word)
                operand_next = True
            elif not waiting:
                raise ValueError("closing bracket without an opening one")
            else:
                waiting.pop()
        elif not operand_next:
            break  # prose or a comment's end after a complete expression
        elif word == "(":
            waiting.append(word)
        else:
            output.append(word)
            operand_next = False
    if operand_next or "(" in waiting:
        raise ValueError("incomplete expression")
    return output + waiting[::-1]


def family_of(identifier: str) -> str:
    """The licence family of an SPDX identifier, or the identifier itself."""
    return next((name for start, name in FAMILIES.items() if identifier.startswith(start)), identifier)


def evaluate(expression: str) -> Licensing:
    """``or`` leaves a choice, ``and`` binds to both sides, ``with`` adds an exception to its left side."""
    stack: list[Licensing] = []
    for symbol in to_postfix(expression):
        if symbol not in _BINDS:
            name = family_of(symbol)
            stack.append(Licensing(frozenset({name}), name in PERMISSIVE))
            continue
        right, left = stack.pop(), stack.pop()
        if symbol == "with":
            stack.append(left)
        else:
            free = left.permissive or right.permissive if symbol == "or" else left.permissive and right.permissive
            stack.append(Licensing(left.families | right.families, free))
    return stack[0]


@dataclass
class Finding:
    """The scan of one text; phrase starts count words from 0."""

    n_words: int = 0
    starts: list[int] = field(default_factory=list)
    notices: set[str] = field(default_factory=set)
    others: set[str] = field(default_factory=set)
    tagged: set[str] = field(default_factory=set)
    permissive: bool | None = None
    score: float = 0.0


class LicenceScanner:
    """Finds ``notices`` (phrase to label), those of ``OTHER_NOTICES``, and SPDX tags."""

    def __init__(self, notices: dict[str, str]):
        self.automaton = ahocorasick.Automaton()
        for phrase, label in {**OTHER_NOTICES, **notices, TAG: None}.items():
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in notices))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> Finding:
        words = (text or "").encode().translate(_FOLD).split()
        found, counted, at = Finding(len(words)), 0, 0
        flat = f" {b' '.join(words).decode()} "
        doubt, has_tag = 1.0, False
        for end, (length, label, located) in self.automaton.iter(flat):
            if label is None:
                has_tag = True
                continue
            if not located:
                found.others.add(label)
                continue
            first = end - length
            if first >= at:
                counted += flat.count(" ", at, first)
                at = first
                word = counted
            else:
                word = flat.count(" ", 0, first)
            found.starts.append(word)
            found.notices.add(label)
        doubt *= (1 - PHRASE_WEIGHT) ** len(found.notices | found.others)
        if has_tag:
            doubt *= self._read_tags(text, found)
        found.score = 1 - doubt
        return found

    @staticmethod
    def _read_tags(text: str, found: Finding) -> float:
        """Take up the expression of every tag; a tag without a readable one is no evidence."""
        doubt = 1.0
        for expression in _TAGGED.findall(text):
            try:
                terms = evaluate(expression)
            except ValueError:
                continue
            found.tagged |= terms.families
            found.permissive = terms.permissive and found.permissive is not False
            doubt = 1 - TAG_WEIGHT
        return doubt


SCAN = """doc_id long, n_words long, n_base long, first_word long, last_word long,
    base_labels string, labels string, score double, permissive boolean"""


def scan_licences(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licences it names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of ``notices``,
    ``labels`` of ``OTHER_NOTICES`` and tags as well; labels are distinct, sorted and
    joined by commas.  ``permissive`` says whether the
    expressions of all tags allow free reuse; it is null without a readable tag.
    A null text counts as empty: no words, empty labels, score 0.
    """
    notices = dict(notices or NOTICES)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(notices)
        for run in short_runs(batches, "text"):
            found = [scanner.scan(text) for text in run["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    run["doc_id"],
                    pa.array([x.n_words for x in found], pa.int64()),
                    pa.array([len(x.starts) for x in found], pa.int64()),
                    pa.array([min(x.starts, default=None) for x in found], pa.int64()),
                    pa.array([max(x.starts, default=None) for x in found], pa.int64()),
                    pa.array([",".join(sorted(x.notices)) for x in found], pa.string()),
                    pa.array([",".join(sorted(x.notices | x.others | x.tagged)) for x in found], pa.string()),
                    pa.array([x.score for x in found], pa.float64()),
                    pa.array([x.permissive for x in found], pa.bool_()),
                ],
                names=[part.split()[0] for part in SCAN.split(",")],
            )

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), scan, SCAN)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
