"""Find benchmark passages in documents, and cut them out.

The benchmark's word windows are hashed and broadcast; each task hashes the windows of
its documents, looks them up and compares the words of every hit.  A broadcast holds
``BLOCK_WINDOWS`` windows at most.  A larger benchmark is searched for in several such
blocks, one after another, over all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrilens.llm import words as w
from agrilens.llm.shared import settle

WINDOW = 10
BLOCK_WINDOWS = 500_000

_FOUND = T.StructField("__found", T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
]))


def find_leaks(documents: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower
    case.  ``spans`` are the word ranges [from, to, ...] that lie in an occurrence of a
    window, merged; ``items`` are the ids of the items such windows come from, sorted as
    text.  An item of fewer words than a window is one window; one without words, or
    with a null text, has none.  An item without an id is searched for but not listed.
    """
    found = _searched(documents.select("doc_id", "text"), benchmark, block_windows)
    starts, ends = (f"filter(__found.spans, (x, i) -> i % 2 = {i})" for i in (0, 1))
    hit = F.expr(f"aggregate(zip_with({starts}, {ends}, (a, b) -> cast(b - a AS long)), 0L, (s, x) -> s + x)")
    return found.select("doc_id", "__found.n_words", hit.alias("n_hit"), "__found.spans", "__found.items")


def without_leaks(documents: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """All documents, in their own columns, with the words of benchmark passages cut out of ``text``."""

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        spans = part[_FOUND.name].field("spans").to_pylist()
        at = part.schema.get_field_index("text")
        texts = [_cut(t, s) for t, s in zip(part["text"].to_pylist(), spans)]
        new = pa.array(texts, part.schema.field(at).type)
        return part.set_column(at, part.schema.field(at), new).drop_columns([_FOUND.name])

    return _searched(documents, benchmark, block_windows, cut, documents.schema)


def _cut(text: str | None, spans: list[int]) -> str | None:
    if not text or not spans:
        return text
    found = w.find_words(pa.array([text]), w.ALPHANUMERIC, lower=True)
    whole, kept, at = text.encode(), [], 0
    for start, end in zip(spans[::2], spans[1::2]):
        kept.append(whole[at:found.start[start]])
        at = found.end[end - 1]
    return b"".join([*kept, whole[at:]]).decode()


def _searched(
    documents: DataFrame, benchmark: DataFrame, block_windows: int, finish: Callable | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """``documents`` with a column that holds what all blocks of the benchmark have in common with them.

    ``finish`` turns each slice into rows of ``schema`` in the same pass as the last block.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = settle(items.mapInArrow(w.by_slice(_item_windows), "size int, hash long, item string, words binary").distinct())
    blocks = -(-windows.count() // block_windows) or 1
    found = documents.withColumn(_FOUND.name, F.lit(None).cast(_FOUND.dataType))
    for block in range(blocks):
        if block:
            found = settle(found)
        chosen = windows.where(F.pmod("hash", F.lit(blocks)) == block)
        sent = documents.sparkSession.sparkContext.broadcast(chosen.select("size", "hash", "item", "words").toArrow())
        if finish and block == blocks - 1:
            return found.mapInArrow(_search(sent, finish), schema)
        found = found.mapInArrow(_search(sent), found.schema)
    return found


def _item_windows(part: pa.RecordBatch) -> pa.RecordBatch:
    found = w.find_words(part["text"], w.ALPHANUMERIC, lower=True)
    hashes = found.hashes()
    rows = []
    for item, first, count in zip(part["item_id"].to_pylist(), found.first, found.count):
        size = int(min(WINDOW, count))
        own = w.window_hashes(hashes[first:first + count], size)
        for i in range(count - size + 1 if count else 0):
            rows.append((size, int(own[i].view(np.int64)), item, _words(found, first + i, size)))
    columns = list(zip(*rows)) or [[]] * 4
    kinds = (pa.int32(), pa.int64(), pa.string(), pa.binary())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["size", "hash", "item", "words"])


def _words(found: w.Words, at: int, size: int) -> bytes:
    """The words from ``at`` on, joined by a space."""
    return b" ".join(found.data[found.start[at]:found.end[at + size - 1]].tobytes().translate(w.TO_ALPHANUMERIC).split())


def _search(sent: Broadcast, finish: Callable = lambda part: part) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = sent.value
        items: dict[bytes, set] = defaultdict(set)
        for words, item in zip(windows["words"].to_pylist(), windows["item"].to_pylist()):
            items[words].add(item)
        size, hashes = windows["size"].to_numpy(), windows["hash"].to_numpy().view(np.uint64)
        known = {int(s): np.unique(hashes[size == s]) for s in np.unique(size)}
        for batch in batches:
            for part in w.slices(batch):
                yield finish(_with_hits(part, known, items))

    return run


def _with_hits(part: pa.RecordBatch, known: dict[int, np.ndarray], items: dict[bytes, set]) -> pa.RecordBatch:
    found = w.find_words(part["text"], w.ALPHANUMERIC, lower=True)
    hashes, row = found.hashes(), found.row
    before = part[_FOUND.name].to_pylist()
    ranges = [list(zip(b["spans"][::2], b["spans"][1::2])) if b else [] for b in before]
    named = [set(b["items"]) if b else set() for b in before]
    for size, hashed in known.items():
        # A table of leading bits passes over nearly all places before the exact look-up.
        maybe = np.zeros(1 << 20, bool)
        maybe[hashed >> np.uint64(44)] = True
        own = w.window_hashes(hashes, size)
        at = np.flatnonzero(maybe[own >> np.uint64(44)] & found.starts_of(size))
        for i in at[np.isin(own[at], hashed)]:
            if (words := _words(found, i, size)) in items:
                start = int(i - found.first[row[i]])
                ranges[row[i]].append((start, start + size))
                named[row[i]] |= items[words]
    result = [
        {"n_words": int(n), "spans": _merged(r), "items": sorted(x for x in i if x is not None)}
        for n, r, i in zip(found.count, ranges, named)
    ]
    at = part.schema.get_field_index(_FOUND.name)
    return part.set_column(at, part.schema.field(at), pa.array(result, part.schema.field(at).type))


def _merged(ranges: list[tuple[int, int]]) -> list[int]:
    flat: list[int] = []
    for start, end in sorted(ranges):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat
