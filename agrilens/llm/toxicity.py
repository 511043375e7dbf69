"""Toxicity of documents by logistic regression over hashed word sequences.

Features are the words of a text, its pairs of neighbouring words and its pairs with one word between,
each hashed into one of ``2 ** BITS`` places and counted once for a text.  The weights are
trained with the FTRL-proximal rule: every place has its own learning rate, and places
without enough evidence stay at exactly zero, so few weights have to be sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm import words as w
from agrilens.llm.shared import bounded_sample, join_small, settle

BITS = 20
SAMPLE_DOCUMENTS = 10_000
THRESHOLD = 0.3

EPOCHS = 3
RATE = 0.3
SMOOTHING = 1.0
# One text pulls by less than 1 in each epoch, so a place has no weight on the word of a single text.
SPARSITY = float(EPOCHS)
SHRINKAGE = 0.1

# What share of documents is taken to be toxic before any label is seen.
PRIOR = 0.1


@dataclass
class Weights:
    """The places with a weight, and what every text starts from."""

    places: np.ndarray
    values: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.places] = self.values
        return table


def train(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Weights:
    """Fit the weights on about ``sample_documents`` whole texts of ``documents`` that ``labels`` (doc_id, toxic) mark.

    The sample is drawn from the ids alone, so no other text leaves its place.  Rows without a
    label are not used.  Without any row, every score is ``PRIOR``.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    known = settle(known.join(documents.select("doc_id"), "doc_id", "left_semi"))
    sample = join_small(documents.select("doc_id", "text"), settle(bounded_sample(known, sample_documents)), "doc_id", "inner")
    features = sample.mapInArrow(w.by_slice(_training_rows), "doc_id long, toxic double, places array<int>")
    # The sample is bounded, so one task can go through it in one order.
    fitted = features.repartition(1).sortWithinPartitions(F.xxhash64("doc_id")).mapInArrow(_fit, "place int, value double").toArrow()
    place, value = fitted["place"].to_numpy(), fitted["value"].to_numpy()
    return Weights(place[place >= 0], value[place >= 0], float(value[place < 0].sum()))


def scored(documents: DataFrame, weights: Weights) -> DataFrame:
    """Per row ``doc_id`` and ``score``, from 0 to 1. Texts without words, or null, get the score of no evidence."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    score = _scorer(documents, weights)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([part["doc_id"], pa.array(score(part["text"]))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(w.by_slice(work), f"doc_id {kind}, score double")


def without_toxic(documents: DataFrame, weights: Weights, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, in their own columns, that score below ``threshold``."""
    score = _scorer(documents, weights)
    return documents.mapInArrow(
        w.by_slice(lambda part: part.filter(pa.array(score(part["text"]) < threshold))), documents.schema
    )


def _scorer(documents: DataFrame, weights: Weights) -> Callable[[pa.Array], np.ndarray]:
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> np.ndarray:
        table = sent.value.table()
        row, place = _features(texts, table != 0)
        total = np.bincount(row, table[place], minlength=len(texts)) + sent.value.bias
        return _chance(total)

    return score


def _chance(evidence: np.ndarray) -> np.ndarray:
    """The chance of being toxic, given the sum of a text's weights."""
    return 1 / (1 + np.exp(-evidence) * (1 - PRIOR) / PRIOR)


def _features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, as (row, place); only ``wanted`` places if given."""
    found = w.find_words(texts, w.ALPHANUMERIC, lower=True)
    hashes, row = found.hashes(), found.row
    rows, places = [], []
    for distance in range(3):
        own = hashes
        if distance:
            ahead = np.concatenate([hashes[distance:], np.zeros(min(distance, len(hashes)), np.uint64)])
            own = w.mix(hashes * np.uint64(2 * distance + 1) + ahead)
        place = (own >> np.uint64(64 - BITS)).astype(np.int64)
        keep = found.starts_of(distance + 1)
        if wanted is not None:
            keep &= wanted[place]
        rows.append(row[keep])
        places.append(place[keep])
    both = np.unique(np.concatenate(rows) << BITS | np.concatenate(places))
    return both >> BITS, both & (1 << BITS) - 1


def _training_rows(part: pa.RecordBatch) -> pa.RecordBatch:
    row, place = _features(part["text"])
    first = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
    places = pa.ListArray.from_arrays(pa.array(first), pa.array(place.astype(np.int32)))
    return pa.record_batch([part["doc_id"].cast(pa.int64()), part["toxic"].cast(pa.float64()), places], ["doc_id", "toxic", "places"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(y, x.values.to_numpy()) for b in batches for y, x in zip(b["toxic"].to_pylist(), b["places"])]
    # One more place, which every text has and which is never held at zero, is the bias.
    always = 1 << BITS
    pull, seen = np.zeros(always + 1), np.zeros(always + 1)
    least = np.full(always + 1, SPARSITY)
    least[always] = 0
    weight = lambda at: np.where(
        np.abs(pull[at]) <= least[at], 0,
        (np.sign(pull[at]) * least[at] - pull[at]) / ((SMOOTHING + np.sqrt(seen[at])) / RATE + SHRINKAGE),
    )
    for _ in range(EPOCHS):
        for toxic, places in rows:
            at = np.append(places, always)
            own = weight(at)
            slope = _chance(own.sum()) - toxic
            pull[at] += slope - (np.sqrt(seen[at] + slope**2) - np.sqrt(seen[at])) / RATE * own
            seen[at] += slope**2
    value = weight(np.arange(always + 1))
    at = np.flatnonzero(value)
    yield pa.record_batch([pa.array(np.where(at == always, -1, at), pa.int32()), pa.array(value[at])], ["place", "value"])
