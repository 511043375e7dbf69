"""Similarity join of documents on the Jaccard similarity of their word shingles.

Each set of shingles is folded into a parity sketch: every shingle is XORed into one
of ``m`` cells, so the number of cells in which two sketches differ is at most the size
of the sets' symmetric difference.  Two sets linked at similarity t differ in at most
(1 - t) / (1 + t) of their joint size; a sketch with more filled cells than that must
agree with a linked one in some filled cell (pigeonhole).  Cells are therefore join
keys.  Their number fits the sets of one size band, and any two sets that can be
linked lie together in the band of the larger one.

Cells shared by few sets give candidate pairs.  In cells shared by many, every set is
only paired with one centre, another one in each cell; pairs that this leaves open are
taken up at the end, and only if no other cell can have found them and the two are not
connected by then.  A second sketch of single bits, whose Hamming distance is at most the
symmetric difference too, passes over most candidates.  Every link is verified on the full
sets, so none is lost and none is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilens.llm import words as w
from agrilens.llm.grouping import group_sizes, group_starts, sorted_groups
from agrilens.llm.shared import components, join_small, settle

SHINGLE = 5
PERCENT = 75
FEW = 8
BLOCK = 500
MET = 8

# A text has several times its own size in cells, so fewer texts are sketched at once.
SKETCHED_BYTES = 1 << 20

_CELLS = "key long, set long, size long, filled long, centre long"
_PLAIN, _MANY = 0, 1


def near_copies(documents: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` reachable by links.

    Words are separated by ASCII white space and compared with A-Z in lower case.  A
    text of fewer words than a shingle is one shingle; a text without words, or a null
    text, has none and is linked with nothing.  Every input row gives a row; rows that
    repeat a text are linked like any others, and so are different texts under one
    ``doc_id``.  A row without a ``doc_id`` gets the component of its text if another row has
    the same set and an id, else null.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sets = settle(texts.mapInArrow(w.by_slice(_sets), "doc_id long, set long, n_shingles long, bits binary"))
    firsts = settle(sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set").agg(F.min(F.struct("doc_id", "n_shingles", "bits")).alias("first")).select("set", "first.*"))
    cells = texts.mapInArrow(w.by_slice(_cells, SKETCHED_BYTES), _CELLS)
    # Sets known to share a crowded cell need no partner there, so they are dealt out evenly.
    dealt = F.when(F.col("centre").isin(_PLAIN, _MANY), F.col("key")).otherwise(F.col("set"))
    found = settle(
        cells.repartition(dealt)
        .sortWithinPartitions("key", F.col("set").bitwiseXOR(F.col("key")))
        .mapInArrow(_candidates, _CELLS)
        .groupBy("key", "set", "size", "filled", "centre").agg(F.count("*").alias("votes"))
    )
    pairs = found.where(F.col("key").isNull()).select(F.col("set").alias("a"), F.col("centre").alias("b"), "votes")
    pairs = settle(_near(pairs, firsts))
    crowded = found.where(F.col("key").isNotNull()).select("key", "set", "size", "filled")

    # The likeliest partner of each set joins most of them, so few pairs are left to verify.
    links = _verified(texts, firsts, pairs.groupBy("a").agg(F.max_by("b", "votes").alias("b")))
    groups = components(links)
    for rest in (lambda: _between(pairs.select("a", "b"), groups), lambda: _left_open(crowded, groups, firsts)):
        more = _verified(texts, firsts, rest())
        if not more.isEmpty():
            links = links.union(more)
            groups = components(links)

    members = firsts.join(groups, firsts["set"] == groups["node"], "left")
    members = members.select("set", "doc_id", F.coalesce("root", "set").alias("root"))
    least = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = members.join(least, "root").select("set", "component_id")
    return sets.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents, in their own columns, of which no linked one has a smaller ``doc_id``.

    Rows without a ``doc_id`` cannot be ranked and stay.
    """
    copies = settle(near_copies(documents).where("component_id < doc_id").select("doc_id"))
    return join_small(documents, copies, "doc_id", "left_anti").select(*documents.columns)


def band_cells(band: int) -> int:
    """How many cells sketch the sets of a band, whose largest have 2 ** (band + 1) shingles.

    The largest must fill more cells than 2/7 of their shingles, by chance too: small
    sets get so many cells that hardly two shingles meet.
    """
    return 512 if band < 7 else (3 << band) // 4 + 16


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as hashes, and where each text's start."""
    found = w.find_words(texts, lower=True)
    hashes = found.hashes()
    count, first = found.count, found.first
    whole = w.window_hashes(hashes, SHINGLE)
    sets = [np.unique(whole[a:a + n - SHINGLE + 1]) for a, n in zip(first, count)]
    for i in np.flatnonzero((count > 0) & (count < SHINGLE)):
        sets[i] = w.window_hashes(hashes[first[i]:first[i + 1]], int(count[i]))[:1]
    for i in np.flatnonzero(count == 0):
        sets[i] = np.zeros(0, np.uint64)
    sizes = np.array([len(s) for s in sets], np.int64)
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes)])


def _names(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(shingles + np.uint64(1)), dtype=np.uint64)])
    return w.mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sets(part: pa.RecordBatch) -> pa.RecordBatch:
    shingles, first = _shingles(part["text"])
    columns = [part["doc_id"], pa.array(_names(shingles, first)), pa.array(np.diff(first)), pa.array(_bits(shingles, first), pa.binary())]
    return pa.record_batch(columns, ["doc_id", "set", "n_shingles", "bits"])


def _bits(shingles: np.ndarray, first: np.ndarray) -> list[bytes]:
    """A sketch of each set in which every shingle flips one bit.

    Its length is the power of two from the set's size on, 64 bits at least; XORing the halves of a
    longer one gives the shorter one of the same set.
    """
    size = np.diff(first)
    length = 1 << np.ceil(np.log2(np.maximum(size, 64))).astype(np.int64)
    base = np.concatenate([[0], np.cumsum(length)])
    bit = (w.mix(shingles + np.uint64(SHINGLE)) & np.repeat(length - 1, size).astype(np.uint64)).astype(np.int64)
    flips = np.bincount(np.repeat(base[:-1], size) + bit, minlength=base[-1]) & 1
    packed = np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()
    return [packed[a:b] for a, b in zip(base // 8, base[1:] // 8)]


def _cells(part: pa.RecordBatch) -> pa.RecordBatch:
    shingles, first = _shingles(part["text"])
    names, size = _names(shingles, first), np.diff(first)
    # Exact copies within a slice are one set.
    rows = np.unique(names, return_index=True)[1]
    rows = rows[size[rows] > 0]
    band = np.floor(np.log2(size[rows])).astype(np.int64)
    upper = 2 * size[rows] >= 3 << band
    rows, band = np.concatenate([rows, rows[upper]]), np.concatenate([band, band[upper] + 1])
    if not len(rows):
        return _cell_rows(*[np.zeros(0, np.int64)] * 5)

    m = np.array([band_cells(b) for b in range(band.max() + 1)])[band]
    base = np.concatenate([[0], np.cumsum(m)])
    each = np.repeat(np.arange(len(rows)), size[rows])
    token = shingles[np.arange(len(each)) - np.repeat(np.cumsum(size[rows]) - size[rows], size[rows]) + first[rows][each]]
    cell = (w.mix(token ^ np.uint64(SHINGLE)) >> np.uint64(32)) * m[each].astype(np.uint64) >> np.uint64(32)
    sketch = np.zeros(base[-1], np.uint64)
    np.bitwise_xor.at(sketch, base[each] + cell.astype(np.int64), token)

    at = np.flatnonzero(sketch)
    owner = np.searchsorted(base, at, side="right") - 1
    filled = np.bincount(owner, minlength=len(rows))
    key = w.mix(sketch[at] + band[owner].astype(np.uint64)).view(np.int64)
    name = names[rows[owner]]
    order = np.argsort(key)
    starts = group_starts(key[order])
    sizes = group_sizes(starts, len(key))
    # A cell that many sets of this slice share: one stays as its centre and says so, the others are settled.
    centre = np.full(len(key), _PLAIN)
    for s, n in zip(starts[sizes > FEW], sizes[sizes > FEW]):
        group = order[s:s + n]
        chosen = group[np.argmin(name[group] ^ key[group])]
        centre[group] = name[chosen]
        centre[chosen] = _MANY
    return _cell_rows(key, name, size[rows[owner]], filled[owner], centre)


def _cell_rows(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in columns], [c.split()[0] for c in _CELLS.split(", ")])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs (set, centre), without a key, and the sets of crowded cells, with their key."""
    for columns, goes_on in sorted_groups(batches):
        key, name, size, filled, centre = columns
        settled = ~np.isin(centre, (_PLAIN, _MANY))
        pairs = [(name[settled], centre[settled])]
        crowded = settled.copy()

        open_ = np.flatnonzero(~settled)
        if len(open_):
            starts = group_starts(key[open_])
            sizes = group_sizes(starts, len(open_))
            many = (sizes > FEW) | np.logical_or.reduceat(centre[open_] == _MANY, starts)
            many[0] |= goes_on
            in_many = np.repeat(many, sizes)
            crowded[open_] = in_many
            lead = np.repeat(name[open_][starts], sizes)
            alike = in_many & _sizes_fit(size[open_], np.repeat(size[open_][starts], sizes))
            pairs.append((name[open_][alike], lead[alike]))
            few, group = open_[~in_many], np.repeat(np.arange(len(starts)), sizes)[~in_many]
            for lag in range(1, FEW):
                near = np.flatnonzero((group[lag:] == group[:-lag]) & _sizes_fit(size[few[lag:]], size[few[:-lag]]))
                pairs.append((name[few[near + lag]], name[few[near]]))
        a, b = (np.concatenate(side) for side in zip(*pairs))
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        none = pa.nulls(len(a), pa.int64())
        yield pa.record_batch([none, pa.array(a), none, none, pa.array(b)], _cell_rows(*columns).schema.names)
        c = [pa.array(x[crowded]) for x in (key, name, size, filled)]
        yield pa.record_batch([*c, pa.nulls(len(c[0]), pa.int64())], _cell_rows(*columns).schema.names)


def _sizes_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * np.minimum(a, b) >= PERCENT * np.maximum(a, b)


def _near(pairs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose bit sketches do not rule out a link."""
    sketch = firsts.select("set", F.struct("n_shingles", "bits").alias("sketch"))
    names = pairs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch["of_a"], batch["of_b"]
            sizes = pc.add(a.field("n_shingles"), b.field("n_shingles")).to_pylist()
            both = zip(a.field("bits").to_pylist(), b.field("bits").to_pylist(), sizes)
            yield batch.filter(pa.array([_can_link(*pair) for pair in both], pa.bool_())).select(names)

    joined = pairs.join(sketch.toDF("a", "of_a"), "a").join(sketch.toDF("b", "of_b"), "b")
    return joined.mapInArrow(run, pairs.schema)


def _can_link(a: bytes, b: bytes, joint: int) -> bool:
    """Whether two bit sketches differ in no more bits than linked sets of ``joint`` shingles together may."""
    if len(a) < len(b):
        a, b = b, a
    number, bits = int.from_bytes(a, "little"), 8 * len(a)
    while bits > 8 * len(b):
        bits //= 2
        number = number >> bits ^ number & (1 << bits) - 1
    distance = (number ^ int.from_bytes(b, "little")).bit_count()
    return bool((100 + PERCENT) * distance <= (100 - PERCENT) * joint)


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose two sets are not in one component."""
    a = groups.toDF("a", "root_a")
    b = groups.toDF("b", "root_b")
    joined = pairs.join(a, "a", "left").join(b, "b", "left")
    return joined.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def _left_open(crowded: DataFrame, groups: DataFrame, firsts: DataFrame) -> DataFrame:
    """Near pairs that only crowded cells can show: neither set has enough other cells to be found by.

    A cell's sets are compared in blocks, each pair of blocks by itself, so no task holds more than
    two blocks of a cell.  Every set brings along its cells just before this one, in the order of
    their keys: two sets that share one of them have met there, so they are compared about once.
    """
    cool = crowded.groupBy("set", "size", "filled").agg(F.count("*").alias("hot"))
    cool = cool.select("set", "size", "filled", (F.col("filled") - F.col("hot")).alias("cool")).where("3 * cool <= size")
    open_ = crowded.join(cool, ["set", "size", "filled"]).join(groups, F.col("set") == F.col("node"), "left")
    open_ = settle(open_.select("key", "set", "size", "cool", F.coalesce("root", "set").alias("root")))
    mixed = open_.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    mixed = mixed.where("low < high").select("key", F.expr(f"n div {BLOCK} + 1").alias("blocks"))
    block = F.pmod("set", "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = open_.join(mixed, "key").withColumn("block", block).withColumn("other", other)
    cell = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    by_key = Window.partitionBy("set").orderBy("key")
    before = [f"before_{i}" for i in range(MET)]
    last = [F.coalesce(F.lag("key", i + 1).over(by_key), "set").alias(name) for i, name in enumerate(before)]
    dealt = dealt.join(open_.select("key", "set", *last), ["key", "set"])
    # In a pair of two blocks only sets of different blocks are compared.
    half = F.when(F.col("block") != F.col("other"), F.col("block"))
    columns = ["set", "size", "cool", "root", F.coalesce(half, F.lit(-1)).alias("half")]
    dealt = dealt.select(cell.alias("cell"), *columns, *before).join(firsts.select("set", "bits"), "set")
    dealt = dealt.select("cell", "bits", "set", "size", "cool", "root", "half", *before)
    dealt = dealt.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(_compared, "a long, b long").distinct()


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (cell, *columns), _ in sorted_groups(batches):
        starts = group_starts(cell)
        found: list[tuple[int, int]] = []
        for at, n in zip(starts, group_sizes(starts, len(cell))):
            bits, name, size, cool, root, half, *before = (c[at:at + n] for c in columns)
            joint = size[:, None] + size
            open_ = (root[:, None] != root) & (name[:, None] > name) & _sizes_fit(size[:, None], size)
            open_ &= (half[:, None] != half) | (half == -1)
            open_ &= (100 + PERCENT) * np.maximum(cool[:, None], cool) <= (100 - PERCENT) * joint
            a, b = np.nonzero(open_)
            met = np.zeros(len(a), bool)
            for x in before:
                for y in before:
                    met |= x[a] == y[b]
            found += [(name[i], name[j]) for i, j in zip(a[~met], b[~met]) if _can_link(bits[i], bits[j], joint[i, j])]
        a, b = zip(*found) if found else ((), ())
        yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _verified(texts: DataFrame, firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that reach the similarity."""
    pairs = settle(pairs)
    named = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = settle(firsts.join(named, "set").select("doc_id", "set"))
    chosen = join_small(texts, wanted, "doc_id", "inner")
    whole = chosen.mapInArrow(w.by_slice(_whole_sets), "set long, shingles binary").dropDuplicates(["set"])
    both = (
        pairs.join(whole.toDF("a", "of_a"), "a").join(whole.toDF("b", "of_b"), "b")
        .mapInArrow(_similar, "a long, b long")
    )
    return settle(both)


def _whole_sets(part: pa.RecordBatch) -> pa.RecordBatch:
    shingles, first = _shingles(part["text"])
    whole = pa.array([shingles[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
    # Another text under the same id has another set.
    own = pa.array(_names(shingles, first) == part["set"].to_numpy())
    return pa.record_batch([part["set"], whole], ["set", "shingles"]).filter(own)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = np.zeros(batch.num_rows, bool)
        for i, (a, b) in enumerate(zip(batch["of_a"], batch["of_b"])):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked[i] = 100 * common >= PERCENT * (len(a) + len(b) - common)
        yield batch.select(["a", "b"]).filter(pa.array(linked))
