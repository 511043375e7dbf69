"""Find and cut passages that already stand in an earlier document.

A window is ``WINDOW`` consecutive words.  Hashing every window and sending it
through a shuffle would cost a row per word.  Instead, shorter anchors are hashed
only at places whose number modulo ``PERIOD`` lies in a difference cover: a set with
two members at every distance.  Wherever two documents share a whole window, some
anchor inside it lies at a covered place in both, so shared anchors locate every
candidate; only these places are then extended to whole windows and compared.

Nearly all anchors stand in one document only, so most work is to rule them out.  They are
shuffled in bundles, packed values of many anchors whose keys belong together, because a row for
each would take far longer to move and sort than to make.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm import words as w
from agrilens.llm.grouping import group_sizes, group_starts, sorted_groups
from agrilens.llm.shared import join_small, settle

WINDOW = 13
PERIOD = 7

# The text behind one bundle, so that a task holds some megabytes of anchors at a time.
BUNDLE_BYTES = 4 << 20
# An anchor that one document repeats more often is a candidate without a partner.
FEW = 8

_PLACES = "key long, doc_id long, at int"
_ANCHOR = np.dtype([("key", "<i8"), ("doc_id", "<i8"), ("at", "<i4")])
_ANNOUNCED = np.int32(2**31 - 1)


def difference_cover(period: int) -> list[int]:
    """The fewest places such that every distance modulo ``period`` lies between two of them."""
    for size in range(1, period + 1):
        for places in combinations(range(period), size):
            if len({(a - b) % period for a in places for b in places}) == period:
                return list(places)
    raise ValueError("period must be positive")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document with repeats: ``doc_id`` and ``cuts``, the word ranges [from, to, from, to, ...] to cut.

    A word is cut if a window over it has the same words as a window of a document with
    a smaller ``doc_id``.  Documents of fewer words than a window, and null texts,
    neither give nor take part.  Rows that repeat a ``doc_id`` count as one document whose
    ranges hold for each of them, and rows without one are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles = texts.mapInArrow(w.by_slice(partial(_anchors, bundles=size // BUNDLE_BYTES + 1)), "bundle long, anchors binary")
    anchors = bundles.repartition("bundle").sortWithinPartitions("bundle").mapInArrow(_in_two_documents, "doc_id long, at int")
    # An anchor serves the windows that start up to PERIOD - 1 words before it.
    starts = settle(_ranges(anchors, 1 - PERIOD, 1))
    candidates = join_small(texts, starts, "doc_id", "inner", "ranges")
    repeats = _after_the_first(candidates.mapInArrow(w.by_slice(_windows), _PLACES))
    return settle(_ranges(repeats, 0, WINDOW)).withColumnRenamed("ranges", "cuts")


def with_cuts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``cuts`` (null: nothing repeats) of every row."""
    return join_small(documents.select("doc_id", "text"), repeated_passages(documents), "doc_id", "left", "cuts")


def without_repeats(documents: DataFrame) -> DataFrame:
    """All documents, in their own columns, with repeated passages cut out of ``text``."""
    cuts = repeated_passages(documents).select(F.col("doc_id").alias("__id"), F.col("cuts").alias("__cuts"))
    cuts = cuts.withColumnRenamed("__id", "doc_id")
    joined = join_small(documents, cuts, "doc_id", "left", "__cuts").select(*documents.columns, "__cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_words(t, c) for t, c in zip(batch["text"].to_pylist(), batch["__cuts"].to_pylist())]
            at = batch.schema.get_field_index("text")
            new = pa.array(texts, batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), new).drop_columns(["__cuts"])

    return joined.mapInArrow(cut, documents.schema)


def cut_words(text: str | None, cuts: list[int] | None) -> str | None:
    """``text`` without the words of the ranges ``cuts``; the space around kept words stays."""
    if not text or not cuts:
        return text
    found = w.find_words(pa.array([text]))
    whole, kept, at = text.encode(), [], 0
    for start, end in zip(cuts[::2], cuts[1::2]):
        if start >= len(found.start):
            break
        kept.append(whole[at:found.start[start]])
        at = found.start[end] if end < len(found.start) else len(whole)
    return b"".join([*kept, whole[at:]]).decode()


def _anchors(part: pa.RecordBatch, bundles: int) -> pa.RecordBatch:
    """The anchors of a slice, packed by ``bundle``; equal keys are in the same one."""
    size = WINDOW - PERIOD + 1
    found = w.find_words(part["text"])
    covered = np.isin(np.arange(PERIOD), difference_cover(PERIOD))
    place = np.arange(len(found.start)) - np.repeat(found.first[:-1], found.count)
    chosen = np.flatnonzero(covered[place % PERIOD] & found.starts_of(size) & np.repeat(found.count >= WINDOW, found.count))
    key = w.window_hashes(found.hashes(), size)[chosen].view(np.int64)
    doc = part["doc_id"].to_numpy()[found.row[chosen]]
    order, least, most = _in_groups(key, doc)
    key, doc, at = key[order], doc[order], place[chosen][order].astype(np.int32)
    # What two documents of this slice share needs no partner from elsewhere: it is marked by
    # a negative place, and one more anchor announces it to the other slices.
    starts = group_starts(key)
    known = (least != most) | np.repeat(group_sizes(starts, len(key)) > FEW, group_sizes(starts, len(key)))
    heads = starts[known[starts]]
    rows = np.empty(len(key) + len(heads), _ANCHOR)
    rows["key"] = np.concatenate([key, key[heads]])
    rows["doc_id"] = np.concatenate([doc, doc[heads]])
    rows["at"] = np.concatenate([np.where(known, ~at, at), np.full(len(heads), _ANNOUNCED)])
    # Known places are dealt out evenly.
    bundle = np.where(rows["at"] < 0, rows["doc_id"] + rows["at"], rows["key"]) % bundles
    order = np.argsort(bundle)
    starts = group_starts(bundle[order])
    bounds = np.append(starts, len(order)).astype(np.int32) * np.int32(_ANCHOR.itemsize)
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(rows[order].tobytes())])
    return pa.record_batch([pa.array(bundle[order][starts], pa.int64()), packed], ["bundle", "anchors"])


def _in_two_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of the anchors that two documents share, from rows sorted by bundle."""
    rows = (row for batch in batches for row in zip(batch["bundle"].to_pylist(), batch["anchors"]))
    for _, bundle in groupby(rows, key=itemgetter(0)):
        found = np.frombuffer(b"".join(packed.as_buffer() for _, packed in bundle), _ANCHOR)
        known = found[found["at"] < 0]
        open_ = found[found["at"] >= 0]
        order, least, most = _in_groups(open_["key"], open_["doc_id"])
        open_ = open_[order]
        starts = group_starts(open_["key"])
        shared = least != most
        if len(starts):
            announced = np.maximum.reduceat(open_["at"], starts) == _ANNOUNCED
            shared |= np.repeat(announced, group_sizes(starts, len(open_)))
        open_ = open_[shared & (open_["at"] != _ANNOUNCED)]
        doc = np.concatenate([known["doc_id"], open_["doc_id"]])
        at = np.concatenate([~known["at"], open_["at"]])
        yield pa.record_batch([pa.array(doc), pa.array(at)], ["doc_id", "at"])


def _windows(part: pa.RecordBatch) -> pa.RecordBatch:
    found = w.find_words(part["text"])
    n = len(found.start)
    ranges = part["ranges"]
    edges = ranges.flatten().to_numpy() + np.repeat(found.first[:-1], ranges.value_lengths().to_numpy())
    starts = np.flatnonzero(w.covered(n, np.minimum(edges[::2], n), np.minimum(edges[1::2], n)) & found.starts_of(WINDOW))
    key = w.window_hashes(found.hashes(), WINDOW)[starts].view(np.int64)
    row = found.row[starts]
    doc = part["doc_id"].to_numpy()[row]
    order, least, _ = _in_groups(key, doc)
    at = (starts - found.first[row]).astype(np.int32)[order]
    # Only the first document of a slice can be the first of all.
    return _place_rows(key[order], doc[order], np.where(doc[order] > least, ~at, at))


def _in_groups(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by key and, in it, the least and the greatest document of each row's key."""
    order = np.argsort(key)
    if not len(key):
        return order, doc, doc
    starts = group_starts(key[order])
    sizes = group_sizes(starts, len(key))
    return order, np.repeat(np.minimum.reduceat(doc[order], starts), sizes), np.repeat(np.maximum.reduceat(doc[order], starts), sizes)


def _place_rows(key: np.ndarray, doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(key, pa.int64()), pa.array(doc, pa.int64()), pa.array(at, pa.int32())], ["key", "doc_id", "at"])


def _after_the_first(places: DataFrame) -> DataFrame:
    """The places (doc_id, at) whose key also stands in an earlier document; places known to match are only passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, doc, at), _ in sorted_groups(batches):
            keep = at < 0
            starts = group_starts(key[~keep])
            first = np.repeat(doc[~keep][starts], group_sizes(starts, np.count_nonzero(~keep)))
            keep[~keep] = doc[~keep] > first
            yield pa.record_batch([pa.array(doc[keep]), pa.array(np.where(at < 0, ~at, at)[keep])], ["doc_id", "at"])

    # Known places need no partner, so they are dealt out evenly.
    dealt = places.withColumn("key", F.when(F.col("at") < 0, F.xxhash64("doc_id", "at")).otherwise(F.col("key")))
    return dealt.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(run, "doc_id long, at int")


def _ranges(places: DataFrame, before: int, after: int) -> DataFrame:
    """Per document the merged ranges from ``at + before`` to ``at + after``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for i in range(batch.num_rows):
                at = np.unique(batch["at"][i].values.to_numpy())
                gaps = np.flatnonzero(np.diff(at) > after - before)
                start = np.maximum(at[np.concatenate([[0], gaps + 1])] + before, 0)
                end = at[np.concatenate([gaps, [len(at) - 1]])] + after
                merged.append(np.stack([start, end], 1).ravel())
            yield pa.record_batch([batch["doc_id"], pa.array(merged, pa.list_(pa.int32()))], ["doc_id", "ranges"])

    return places.groupBy("doc_id").agg(F.collect_list("at").alias("at")).mapInArrow(merge, "doc_id long, ranges array<int>")
