"""Quality rules over documents, kept in a ledger.

``ledger`` reads every text once and stores its measurements and one bit for each rule
that it fails.  A policy is a named choice of rules, so policies can be applied, compared
and changed without reading a text again: a document fails a policy if its bits and the
policy's have any in common.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm import words as w

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

# Each rule by name: the condition under which a document fails it. A rule's bit is its place.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 30 * n_lines",
    "shouting": "n_capitals > 60 AND 2 * n_capitals > word_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}

BASE = ("few_words", "repeated_words")
POLICIES = {
    "base": BASE,
    "2024-1": (*BASE, "many_symbols", "repeated_lines"),
    "2024-2": (*BASE, "many_symbols", "repeated_lines", "shouting", "short_words", "long_words"),
}
CURRENT = "2024-2"

_CAPITAL = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_MEASURED = "n_words long, word_chars long, n_capitals long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def ledger(documents: DataFrame) -> DataFrame:
    """Per row ``doc_id``, the measurements of its text and ``failed``, a bit for each rule of ``RULES``.

    Words are separated by ASCII white space.  ``n_lines`` counts lines with a word,
    ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the words in
    windows of ``WINDOW`` words that the text holds twice or more; ``n_capitals`` counts A-Z.
    A null text is empty.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    measured = documents.select("doc_id", "text").mapInArrow(w.by_slice(_measure), f"doc_id {kind}, {_MEASURED}")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def mask(rules: Sequence[str]) -> int:
    """The bits of some rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def passes(rules: Sequence[str]) -> F.Column:
    """Whether a row of the ledger fails none of ``rules``."""
    return F.col("failed").bitwiseAND(F.lit(mask(rules))) == 0


def ablation(book: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Per rule: the documents that fail it, and those that only it keeps out (``alone``).

    The ledger is first counted by its bits, so what follows works on a row for each
    combination of failures.
    """
    counts = book.groupBy(F.col("failed").bitwiseAND(F.lit(mask(rules))).alias("failed")).count()
    named = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in rules)))
    each = counts.select("failed", "count", named.alias("r")).select("failed", "count", "r.*")
    held = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return each.groupBy("rule").agg(
        held(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("failing"),
        held(F.col("failed") == F.col("bit")).alias("alone"),
    )


def _measure(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = [t or "" for t in part["text"].to_pylist()]
    found = w.find_words(part["text"])
    lines = [[line for line in t.split("\n") if line.strip(SPACES)] for t in texts]
    columns = {
        "n_words": found.count,
        "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in texts],
        "n_capitals": w.sums(_CAPITAL[found.data], w.text_bytes(part["text"])[1]),
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_lines": [len(x) for x in lines],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": _repeated(found),
    }
    return pa.record_batch([part["doc_id"], *(pa.array(c, pa.int64()) for c in columns.values())], ["doc_id", *columns])


def _repeated(found: w.Words) -> np.ndarray:
    """For each text, its words in windows that it holds twice or more."""
    at = np.flatnonzero(found.starts_of(WINDOW))
    row = found.row[at]
    # The text's number goes into the hash, so that only windows of one text are equal.
    hashes = w.mix(w.window_hashes(found.hashes(), WINDOW)[at] + row.astype(np.uint64))
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    twice = at[order[np.concatenate([same, [False]])[:len(at)] | np.concatenate([[False], same])[:len(at)]]]
    return w.sums(w.covered(len(found.start), twice, twice + WINDOW), found.first)
