"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of three-character sequences, trained
on all of its labelled documents.  All models stand together in sorted arrays
of hashed sequences, with a column of costs for each language, so one look-up serves all of them.
The language whose model needs the fewest bits per character wins.  A text that needs more
bits than nearly all labelled texts of the winner do is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm.words import slices

DISCOUNT = 0.75
ACCEPTED_SHARE = 0.995
UNKNOWN = "und"

# Characters are numbers below 2 ** 21, so three of them fill one 64-bit number.
_BITS = 21
_PAIR = (1 << 2 * _BITS) - 1
_ONE = (1 << _BITS) - 1
_SLICE_BYTES = 2 << 20


@dataclass
class Models:
    """Costs in bits, a column for each language: of a character after two, after one and alone.

    The ``back`` tables hold what it costs to fall back to the next shorter sequence.
    """

    languages: list[str]
    after_two: tuple[np.ndarray, np.ndarray]
    back_two: tuple[np.ndarray, np.ndarray]
    after_one: tuple[np.ndarray, np.ndarray]
    back_one: tuple[np.ndarray, np.ndarray]
    alone: tuple[np.ndarray, np.ndarray]
    unseen: float
    limits: dict[str, float] = field(default_factory=dict)

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """The bits that each language needs for the last character of each sequence of three."""
        total, found = _look_up(self.after_two, grams)
        rest = np.flatnonzero(~found)
        if len(rest):
            total[rest] = _look_up(self.back_two, grams[rest] >> _BITS)[0]
            cost, found = _look_up(self.after_one, grams[rest] & _PAIR)
            total[rest] += cost
            rest = rest[~found]
            cost, found = _look_up(self.alone, grams[rest] & _ONE)
            cost[~found] = self.unseen
            total[rest] += _look_up(self.back_one, grams[rest] >> _BITS & _ONE)[0] + cost
        return total


def train(labelled: DataFrame) -> Models:
    """Fit a model for each ``lang`` of ``labelled`` (doc_id, text, lang) on all of its whole texts.

    Rows without a language are not used.  Only the counts of distinct sequences leave the tasks; their
    number follows the alphabets, not the texts.
    """
    known = labelled.where("lang IS NOT NULL").select("doc_id", "lang", "text")
    grams = known.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    models = fit(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    if models.languages:
        own = identified(known, models, keep=["lang"]).where("lang = lang_pred")
        limits = own.groupBy("lang").agg(F.percentile_approx("bits", ACCEPTED_SHARE, F.lit(1000)))
        models.limits = dict(limits.toArrow().to_pandas().itertuples(index=False))
    return models


def identified(documents: DataFrame, models: Models, keep: list[str] | None = None) -> DataFrame:
    """Per row ``doc_id``, ``lang_pred``, ``score``, ``bits`` and ``accepted``.

    ``bits`` is the winner's cost per character and ``score`` how clearly it beats the other
    languages, from 0 to 1.  Only letters count; all else is a gap between words.  Without
    a letter, or a model, the language is ``und``, the score 0 and ``bits`` null.  Ties go to the
    first language by name.
    """
    sent = documents.sparkSession.sparkContext.broadcast(models)
    chosen = documents.select("doc_id", *(keep or []), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=_SLICE_BYTES):
                found = _identify(part["text"], sent.value)
                yield pa.record_batch([*part.columns[:-1], *found.values()], [*part.schema.names[:-1], *found])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInArrow(run, f"{kept}, lang_pred string, score double, bits double, accepted boolean")


def fit(counts: pa.Table) -> Models:
    """Interpolated Kneser-Ney models from how often each language has each sequence of three (lang, gram, n)."""
    languages = sorted(set(counts["lang"].to_pylist()))
    grams, at = np.unique(counts["gram"].to_numpy(), return_inverse=True)
    number = {name: i for i, name in enumerate(languages)}
    n = np.zeros((len(grams), len(languages)))
    n[at, [number[x] for x in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    # Shorter sequences count by how many different characters stand before them.
    pairs, of_pair = np.unique(grams & _PAIR, return_inverse=True)
    n_pairs = _grouped(n > 0, of_pair, len(pairs))
    ends, of_end = np.unique(pairs & _ONE, return_inverse=True)
    n_ends = _grouped(n_pairs > 0, of_end, len(ends))

    even = 1 / (len(ends) + 1)
    total = np.maximum(n_ends.sum(axis=0), 1)
    left = DISCOUNT * (n_ends > 0).sum(axis=0) / total
    alone = np.maximum(n_ends - DISCOUNT, 0) / total + np.maximum(left, 1e-6) * even
    one, back_one = _interpolated(n_pairs, pairs >> _BITS, alone[of_end])
    two, back_two = _interpolated(n, grams >> _BITS, one[of_pair])
    bits = lambda table: -np.log2(table).astype(np.float32)
    return Models(
        languages, (grams, bits(two)), (back_two[0], bits(back_two[1])), (pairs, bits(one)),
        (back_one[0], bits(back_one[1])), (ends, bits(alone)), float(-np.log2(1e-6 * even)),
    )


def _interpolated(n: np.ndarray, before: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Probabilities of sequences counted by ``n``, and the weight that each beginning leaves to shorter ones."""
    contexts, of = np.unique(before, return_inverse=True)
    total = _grouped(n, of, len(contexts))
    left = np.where(total > 0, DISCOUNT * _grouped(n > 0, of, len(contexts)) / np.maximum(total, 1), 1)
    return np.maximum(n - DISCOUNT, 0) / np.maximum(total[of], 1) + left[of] * shorter, (contexts, left)


def _grouped(n: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    total = np.zeros((groups, n.shape[1]))
    np.add.at(total, group, n)
    return total


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``keys`` in a sorted table, zero where there is none, and which were found."""
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    found = table[0][at] == keys
    rows = table[1][at]
    rows[~found] = 0
    return rows, found


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sequences of three characters of all texts, and where each text's start.

    A text is its letters in lower case, with one space between words and two in front.
    """
    lowered = [(t or "").lower() for t in texts.to_pylist()]
    codes = np.frombuffer("".join(f"  {t} " for t in lowered).encode("utf-32-le"), np.uint32)
    codes = np.where(_letters()[codes], codes, ord(" ")).astype(np.int64)
    first = np.concatenate([[0], np.cumsum([len(t) + 3 for t in lowered], dtype=np.int64)])
    gap = codes == ord(" ")
    front = np.zeros(len(codes), bool)
    front[first[:-1]] = front[first[:-1] + 1] = True
    keep = ~gap | front
    keep[1:] |= ~gap[:-1]
    kept = np.flatnonzero(keep)
    codes = np.concatenate([np.full(2, ord(" ")), codes[kept]])
    grams = codes[:-2] << 2 * _BITS | codes[1:-1] << _BITS | codes[2:]
    own = ~front[kept]
    return grams[own], np.searchsorted(kept[own], first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, most=_SLICE_BYTES)):
        for language in part["lang"].unique():
            own = part.filter(pc.equal(part["lang"], language))
            grams, n = np.unique(_grams(own["text"])[0], return_counts=True)
            yield pa.record_batch([pa.array([language.as_py()] * len(n), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])


def _identify(texts: pa.Array, models: Models) -> dict[str, pa.Array]:
    grams, first = _grams(texts)
    size = np.diff(first)
    bits = np.zeros((len(texts), max(1, len(models.languages))))
    lettered = size > 0
    if lettered.any() and models.languages:
        total = np.add.reduceat(models.costs(grams), first[:-1][lettered], axis=0, dtype=np.float64)
        bits[lettered] = total / size[lettered, None]
    known = lettered & bool(models.languages)
    best = bits.argmin(axis=1)
    least = bits.min(axis=1)
    # The winner's share if every character beyond it halves a language's chance, for ten characters.
    score = np.where(known, 1 / np.exp2(-10 * (bits - least[:, None])).sum(axis=1), 0)
    names = [models.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
    accepted = [bool(k) and b <= models.limits.get(name, np.inf) for b, k, name in zip(least, known, names)]
    return {
        "lang_pred": pa.array(names, pa.string()),
        "score": pa.array(score, pa.float64()),
        "bits": pa.array(least, pa.float64(), mask=~known),
        "accepted": pa.array(accepted, pa.bool_()),
    }
