"""Licence notices in documents: exact phrases, and short notices with a few errors.

A notice with at most ``ERRORS`` wrong, missing or extra characters contains at least one
of ``ERRORS + 1`` pieces of the notice unchanged.  All pieces are looked for in one pass;
only where one stands, a bounded-error pattern checks the whole notice and reports where
it lies and how many errors it has.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from agrilens.llm import words as w

ERRORS = 3

# Phrases whose words stand next to each other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Short notices, as words in lower case, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "this work is licensed under cc by": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}

_SPAN = "struct<label: string, first_word: bigint, last_word: bigint, errors: bigint>"
_KIND = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64())]))


def scan(documents: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``phrases`` and ``notices``.

    Both lists hold a label, the first and the last word and, for notices, the errors.
    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower
    case; notices are compared with the words joined by a space.  Places of one notice do not
    overlap.  An empty or null text has none.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, phrases array<{_SPAN}>, notices array<{_SPAN}>"
    return documents.select("doc_id", "text").mapInArrow(w.by_slice(_scan), schema)


def _seeds() -> ahocorasick.Automaton:
    """Finds the pieces of all notices; each piece knows its notices and its place in them."""
    places: dict[str, list] = {}
    for notice in NOTICES:
        errors = _allowed(notice)
        cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
        for start, end in zip(cuts, cuts[1:]):
            places.setdefault(notice[start:end], []).append((notice, start))
    found = ahocorasick.Automaton()
    for piece, where in places.items():
        found.add_word(piece, (len(piece), where))
    found.make_automaton()
    return found


def _allowed(notice: str) -> int:
    """Short notices are allowed fewer errors, so that no piece is shorter than seven characters."""
    return min(ERRORS, len(notice) // 7 - 1)


_PATTERNS = {n: regex.compile(rf"(?b)(?:{n}){{e<={_allowed(n)}}}") for n in NOTICES}
_SEEDS = _seeds()


def _scan(part: pa.RecordBatch) -> pa.RecordBatch:
    counts, phrases, notices = [], [], []
    for text in part["text"].to_pylist():
        words = (text or "").encode().translate(w.TO_ALPHANUMERIC).split()
        joined = b" ".join(words).decode()
        exact, close = _exact(joined), _close(joined)
        starts = list(accumulate((len(word) + 1 for word in joined.split(" ")), initial=0)) if exact or close else []
        counts.append(len(words))
        phrases.append([_span(starts, *place) for place in exact])
        notices.append([_span(starts, *place) for place in close])
    columns = [pa.array(counts, pa.int64()), pa.array(phrases, _KIND), pa.array(notices, _KIND)]
    return pa.record_batch([part["doc_id"], *columns], ["doc_id", "n_words", "phrases", "notices"])


def _exact(joined: str) -> list[tuple[str, int, int, int]]:
    found = []
    padded = f" {joined} "
    for phrase, label in PHRASES.items():
        at = padded.find(f" {phrase} ")
        while at >= 0:
            found.append((label, at, at + len(phrase), 0))
            at = padded.find(f" {phrase} ", at + 1)
    return found


def _close(joined: str) -> list[tuple[str, int, int, int]]:
    reach: dict[str, int] = {}
    found = []
    for end, (length, where) in _SEEDS.iter(joined):
        for notice, start in where:
            slack = _allowed(notice)
            low = max(0, end + 1 - length - start - slack, reach.get(notice, 0))
            match = _PATTERNS[notice].search(joined, low, end + 1 - length - start + len(notice) + slack)
            if match and match.end() > match.start():
                reach[notice] = match.end()
                start, end = match.start(), match.end()
                while joined[start] == " ":
                    start += 1
                found.append((NOTICES[notice], start, end - (joined[end - 1] == " "), sum(match.fuzzy_counts)))
    return found


def _span(starts: list[int], label: str, start: int, end: int, errors: int) -> dict:
    """A place in text by its first and last word, looked up among the places where words start."""
    first, last = (bisect_right(starts, at) - 1 for at in (start, end - 1))
    return {"label": label, "first_word": first, "last_word": last, "errors": errors}
