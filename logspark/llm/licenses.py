"""Licence notices in texts and what they allow.

A text is reduced to its words: digits, letters and anything beyond ASCII, with
A-Z in lower case.  An Aho-Corasick automaton runs over the words once and finds
all notice phrases and identifier tags.  After a tag such as
``SPDX-License-Identifier:`` stands an expression, for example
``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause)``, which a
shunting-yard parser evaluates: with OR the user may choose the freest licence,
with AND the strictest one binds, and WITH adds an exception that loosens one.
"""

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Notice phrases, in words, and the labels they stand for.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: More phrases, which identify a licence by its usual wording.
NOTICES = {
    "creative commons attribution": "cc-by",
    "licensed under the apache license": "apache-2.0",
    "apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl-2.0",
    "public domain dedication": "cc0",
}
TAGS = ("spdx license identifier", "license expression")
_EXPRESSION = re.compile(
    r"(?:spdx[-_ ]license[-_ ]identifier|license[-_ ]expression)[\"']?[ \t]*[:=][ \t]*[\"']?([A-Za-z0-9 \t.+():-]+)", re.I)

#: How freely a text may be used, from 0 (not at all) to 1 (without conditions), by how a label begins.
FREEDOM = {"cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "apache": 0.9, "cc-by-nc": 0.3,
           "cc-by-nd": 0.3, "cc-by-sa": 0.6, "cc-by": 0.8, "mpl": 0.6, "lgpl": 0.5, "gpl": 0.4, "agpl": 0.3,
           "reserved": 0.0}
UNKNOWN, LOOSENED = 0.2, 0.2

_WORDS_ONLY = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 32
                    for c in range(256))
_TOKEN = re.compile(r"[()]|[^\s()]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


def freedom(label: str) -> float:
    """The value of the longest entry of ``FREEDOM`` that ``label`` begins with."""
    return FREEDOM.get(max((k for k in FREEDOM if label.startswith(k)), key=len, default=""), UNKNOWN)


def _apply(values: list[float], op: str) -> None:
    right, left = values.pop(), values.pop()
    values.append({"or": max, "and": min, "with": lambda a, b: min(1.0, a + LOOSENED)}[op](left, right))


def _parse(tokens: list[str]) -> tuple[int, list[str], float]:
    """The longest well-formed expression that ``tokens`` begin with: its length, labels and value.

    One pass remembers the last place at which the expression was complete.
    Outside parentheses at most one operator of each kind is pending, so
    little has to be kept for it.
    """
    values: list[float] = []
    labels: list[str] = []
    pending: list[str] = []
    depth, operand_next = 0, True
    complete = 0, 0, [], [0.0], []
    for at, token in enumerate(tokens, 1):
        word = token.lower()
        last: list[str] = []
        n_labels = len(labels)
        if word in _BINDS:
            if operand_next:
                break
            while pending and pending[-1] != "(" and _BINDS[pending[-1]] >= _BINDS[word]:
                _apply(values, pending.pop())
            pending.append(word)
            operand_next = True
            continue
        if word == ")":
            if operand_next or not depth:
                break
            while (op := pending.pop()) != "(":
                _apply(values, op)
            depth -= 1
        elif not operand_next:
            break
        elif word == "(":
            pending.append(word)
            depth += 1
            continue
        else:
            # At the end of an expression, a full stop or colon belongs to the prose.
            ended = word.rstrip(".:")
            if not (pending and pending[-1] == "with"):
                labels.append(word)
                last = [ended]
            values.append(freedom(word))
            operand_next = False
            if not ended or ended in _BINDS:
                continue
        if not depth:
            complete = at, n_labels, last, values[:], pending[:]
    length, n_labels, last, values, pending = complete
    while pending:
        _apply(values, pending.pop())
    return length, labels[:n_labels] + last, values[0]


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """The licence labels of an expression and how freely it lets a text be used; null if it is not well formed."""
    tokens = _TOKEN.findall(expression)
    length, labels, value = _parse(tokens)
    return (labels, value) if length and length == len(tokens) else None


def leading_expression(text: str) -> tuple[list[str], float] | None:
    """Evaluate the longest well-formed expression at the start of ``text``: prose may follow it on the line."""
    length, labels, value = _parse(_TOKEN.findall(text))
    return (labels, value) if length else None


def notices() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*PHRASES, *NOTICES, *TAGS):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str, automaton: ahocorasick.Automaton) -> dict:
    """The notices of one text; see ``find_licenses``."""
    words = text.encode("utf-8", "replace").translate(_WORDS_ONLY).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    places, labels, values = [], [], []
    word = at = 0
    tagged = False
    for end, phrase in automaton.iter(joined):
        start = end - len(phrase) - 1
        if phrase in TAGS:
            tagged = True
            continue
        if phrase in PHRASES:
            # Matches come by their ends, so a longer one may start before the last.
            word, at = word + joined.count(" ", at, start) if start >= at else joined.count(" ", 0, start), start
            places.append({"label": PHRASES[phrase], "word": word})
        labels.append(PHRASES.get(phrase) or NOTICES[phrase])
        values.append(freedom(labels[-1]))
    for m in _EXPRESSION.finditer(text) if tagged else ():
        if found := leading_expression(m[1]):
            labels += found[0]
            values.append(found[1])
    return {"n_words": len(words), "places": places, "labels": sorted(set(labels)), "score": min(values, default=0.0)}


FOUND = pa.struct([
    ("n_words", pa.int64()), ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
    ("labels", pa.list_(pa.string())), ("score", pa.float64())])


def find_licenses(text: Column) -> Column:
    """A struct per text.

    ``n_words``; ``places``: label and first word (from 0) of each phrase of
    ``PHRASES``; ``labels``: all labels found, sorted; ``score``: how freely the
    text may be used, by its strictest notice, and 0 without any.  A null or
    empty text has no words and no labels.
    """

    @F.arrow_udf("struct<n_words:bigint,places:array<struct<label:string,word:bigint>>,labels:array<string>,score:double>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = notices()
        for column in columns:
            yield pa.array([scan(t.as_py(), automaton) for t in column], FOUND)

    return find(F.coalesce(text, F.lit("")))
