"""Licence notices and identifier tags in texts.

One automaton finds all notice phrases and identifier tags in a single pass over
a text's words.  The expression after an ``SPDX-License-Identifier`` tag is parsed with its
``AND``, ``OR`` and ``WITH``, and valued by how much it restricts reuse.
"""

from __future__ import annotations

import re
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrase: label, and how much the notice restricts reuse (0 not at all, 1 reserves all rights).
NOTICES = {
    "cc by": ("cc-by", 0.25),
    "general public license": ("gpl", 0.75),
    "all rights reserved": ("reserved", 1.0),
    "apache license": ("apache", 0.25),
    "cc by nc": ("cc-by-nc", 1.0),
    "cc by nd": ("cc-by-nd", 1.0),
    "cc by sa": ("cc-by-sa", 0.5),
    "lesser general public license": ("lgpl", 0.5),
    "affero general public license": ("agpl", 0.75),
    "mit license": ("mit", 0.25),
    "mozilla public license": ("mpl", 0.5),
    "permission is hereby granted free of charge": ("mit", 0.25),
    "redistribution and use in source and binary forms": ("bsd", 0.25),
}
# Beginning of a licence identifier: how much it restricts reuse.  Others count as 1.
IDENTIFIERS = {
    "0bsd": 0.0, "agpl": 0.75, "apache": 0.25, "bsd": 0.25, "cc-by-nc": 1.0, "cc-by-nd": 1.0, "cc-by-sa": 0.5,
    "cc-by": 0.25, "cc0": 0.0, "epl": 0.5, "gpl": 0.75, "isc": 0.25, "lgpl": 0.5, "mit": 0.25, "mpl": 0.5,
    "unlicense": 0.0, "zlib": 0.25,
}
_WITH_EXCEPTION = 0.5  # at most, once a licence grants an exception
_BINDING = {"or": 1, "and": 2, "with": 3}
_TAG_WORDS = "spdx license identifier"
_TAG = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+|\S")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(_LOWER)


def _restriction(identifier: str) -> float:
    fitting = [start for start in IDENTIFIERS if identifier.startswith(start)]
    return IDENTIFIERS[max(fitting, key=len)] if fitting else 1.0


def evaluate_expression(text: str) -> tuple[list[str], float] | None:
    """Licences named by an expression, and how much it restricts reuse; None if it isn't one.

    ``A OR B`` restricts as its milder side, ``A AND B`` as its stricter one, and
    ``A WITH exception`` at most as a weak copyleft.  Operators bind in the order
    WITH, AND, OR.  What follows a complete expression is ignored.
    """
    values: list[float] = []
    waiting: list[str] = []
    names: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        values.append({"or": min, "and": max, "with": lambda a, _: min(a, _WITH_EXCEPTION)}[operator](left, right))

    operand_next = True
    for token in _TOKEN.findall(text.lower()):
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and token[0].isalnum() and token not in _BINDING:
            exception = bool(waiting) and waiting[-1] == "with"
            values.append(_restriction(token))
            names += [] if exception else [token]
            operand_next = False
        elif not operand_next and token in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply(waiting.pop())
            waiting.pop()
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return names, values[0]


def _automaton(phrases: dict[str, tuple[str, float]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*phrases, _TAG_WORDS]:
        found.add_word(f" {phrase.encode().decode('latin-1')} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton,
              phrases: dict[str, tuple[str, float]]) -> tuple[int, list[tuple[str, str | None, int, float]]]:
    """Number of words, and (label, phrase, first word, restriction) of every notice and tag, by place.

    A tag has no phrase, and gives a row for every licence that it names.
    """
    data = text.encode(errors="replace")
    words = data.translate(_WORDS_ONLY).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    found, tags, word, at = [], [], 0, 0
    for end, phrase in automaton.iter(line):
        start = end - len(phrase.encode()) - 1
        word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        if phrase == _TAG_WORDS:
            tags.append(word)
        else:
            found.append((phrases[phrase][0], phrase, word, phrases[phrase][1]))
    if tags:  # their expressions need the text as it was
        lower, begins, before = data.translate(_LOWER), re.finditer(rb"[^ ]+", data.translate(_WORDS_ONLY)), -1
        for word in tags:
            place = next(islice(begins, word - before - 1, None))
            before = word
            if tag := _TAG.match(lower, place.start()):
                names, restriction = evaluate_expression(tag[1].decode()) or ((), 0.0)
                found += [(name, None, word, restriction) for name in names]
    return len(words), sorted(found, key=lambda row: row[2])


def find_licences(text: Column, phrases: dict[str, tuple[str, float]] = NOTICES) -> Column:
    """Struct of ``n_words`` and ``notices``, an array of (label, phrase, word, restriction) by place.

    Words are runs of letters and digits, so punctuation and line ends inside a
    phrase don't matter.  Null and empty texts have no words and no notices.
    """
    @F.arrow_udf("struct<n_words:bigint,"
                 "notices:array<struct<label:string,phrase:string,word:bigint,restriction:double>>>")
    def scan(texts: pa.Array) -> pa.Array:
        automaton = _automaton(phrases)
        rows = [scan_text(value.as_py() or "", automaton, phrases) for value in texts]
        notice = pa.struct([("label", pa.string()), ("phrase", pa.string()), ("word", pa.int64()),
                            ("restriction", pa.float64())])
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in rows], pa.int64()),
             pa.array([[dict(zip(("label", "phrase", "word", "restriction"), found)) for found in notices]
                       for _, notices in rows], pa.list_(notice))], ["n_words", "notices"])

    return scan(text)
