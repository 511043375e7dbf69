"""What each of several filters removes, in every order in which they can be applied.

A document fails some of five filters, which makes a mask of five bits.  Its mask fixes what
happens to it in all 120 orders of the filters, so every mask is turned into one big integer
with a field for each outcome of all 600 steps.  Adding the integers of a part of the corpus adds up
all its counts at once; fields are wide enough that none can run into the next.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilens.llm import words as w

FILTERS = "ABCDE"
FEWEST_WORDS = 200
DISTINCT_PERCENT = 50
CAPITALS_PERCENT = 2
MARKUP = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

ORDERS = ["".join(order) for order in permutations(FILTERS)]
OUTCOMES = ("kept", "removed", "redundant", "good_lost", "toxic_lost")
_COPY = 1 << FILTERS.index("E")
_FIELD_BYTES = 8


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` (a source), ``filter_order`` and ``step``: what the step's filter does to the part.

    Filters: A, under ``FEWEST_WORDS`` words; B, under half of the words distinct; C, over 2 in 100
    characters are capitals A-Z; D, a sign of ``MARKUP``; E, the text of a document with a smaller
    ``doc_id``, wherever that one is.  A null text is empty and a null source is the part ``''``.  A row
    without a ``doc_id`` is nobody's copy, nor is anyone its.  A document with several labels has
    each mark that any of them gives.  An empty table has no parts.
    """
    counted = _counted(documents, labels)
    steps = ", ".join(f"{name} long" for name in (*OUTCOMES, "unique_fails", "shapley"))
    # A part has a row for each mask and label, 128 at most.
    return counted.groupBy("part").applyInArrow(_totals, f"part string, filter_order string, step int, {steps}")


def _counted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part have each mask and labels: ``part``, ``mask``, ``good``, ``toxic``, ``n``."""
    chosen = documents.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text")
    judged = chosen.mapInArrow(w.by_slice(_judged), "doc_id long, part string, mask int, digest binary")
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    no = F.lit(False)
    judged = judged.join(marked, "doc_id", "left").withColumns({"good": F.coalesce("good", no), "toxic": F.coalesce("toxic", no)})
    # Copies are counted together before they meet, so a text that fills a third of the table is a few rows.
    alike = ["digest", "mask", "part", "good", "toxic"]
    by_id = judged.groupBy(*alike, "doc_id").agg(F.count("*").alias("n"))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))
    copies = by_id.groupBy(*alike).agg(
        F.sum("n").alias("n"), F.min(named).alias("first"), F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("nameless"),
    )
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    firsts = F.col("nameless") + F.when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0)
    copies = copies.withColumn("least", least).withColumn("firsts", firsts)
    both = F.array(
        F.struct("mask", F.col("firsts").alias("n")),
        F.struct((F.col("mask") + _COPY).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")),
    )
    counts = copies.select("part", "good", "toxic", F.inline(both)).where("n > 0")
    return counts.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))


def _judged(part: pa.RecordBatch) -> pa.RecordBatch:
    """The mask of each text's own failures, A to D, and a digest that tells copies."""
    masks, digests = [], []
    for text in part["text"].to_pylist():
        data = (text or "").encode()
        words = data.split()
        capitals = len(data) - len(data.translate(None, CAPITALS))
        fails = (
            len(words) < FEWEST_WORDS,
            100 * len(set(words)) < DISTINCT_PERCENT * len(words),
            100 * capitals > CAPITALS_PERCENT * len(text or ""),
            len(data.translate(None, MARKUP)) < len(data),
        )
        masks.append(sum(fail << i for i, fail in enumerate(fails)))
        digests.append(hashlib.sha256(data).digest())
    return pa.record_batch([part["doc_id"], part["part"], pa.array(masks, pa.int32()), pa.array(digests, pa.binary())], ["doc_id", "part", "mask", "digest"])


@lru_cache(maxsize=None)
def packed(mask: int, good: bool, toxic: bool) -> int:
    """What happens to one document with these failures and labels, at every step of every order."""
    fields = np.zeros((len(ORDERS), len(FILTERS), len(OUTCOMES)), f"<u{_FIELD_BYTES}")
    for o, order in enumerate(ORDERS):
        there = True
        for s, name in enumerate(order):
            fails = bool(mask >> FILTERS.index(name) & 1)
            removed = there and fails
            fields[o, s] = there and not fails, removed, fails and not there, removed and good, removed and toxic
            there = there and not fails
    return int.from_bytes(fields.tobytes(), "little")


def _totals(rows: pa.Table) -> pa.Table:
    """All steps of one part from the numbers of its documents with each mask."""
    total, alone = 0, dict.fromkeys(FILTERS, 0)
    for row in rows.to_pylist():
        total += row["n"] * packed(row["mask"], row["good"], row["toxic"])
        for i, name in enumerate(FILTERS):
            alone[name] += row["n"] * (row["mask"] == 1 << i)
    shape = len(ORDERS), len(FILTERS), len(OUTCOMES)
    fields = np.frombuffer(total.to_bytes(_FIELD_BYTES * int(np.prod(shape)), "little"), f"<i{_FIELD_BYTES}").reshape(shape)
    names = np.array([list(order) for order in ORDERS])
    removed = fields[:, :, OUTCOMES.index("removed")]
    shares = {name: int(removed[names == name].sum()) for name in FILTERS}
    n = len(ORDERS) * len(FILTERS)
    columns = {
        "part": pa.array([rows["part"][0].as_py()] * n, pa.string()),
        "filter_order": pa.array(np.repeat(ORDERS, len(FILTERS)).tolist()),
        "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))),
        **{name: pa.array(fields[:, :, i].ravel()) for i, name in enumerate(OUTCOMES)},
        "unique_fails": pa.array([alone[name] for name in names.ravel()], pa.int64()),
        "shapley": pa.array([shares[name] for name in names.ravel()], pa.int64()),
    }
    return pa.table(columns)
