import random

import pyarrow as pa
import pytest

from agrilens.llm import near_copies, repeats
from agrilens.llm.shared import components
from helpers_llm import LOWER, ODD, frame, none, numbered, spaced


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [f"b{rng.randrange(500)}" for _ in range(120)]
    shared = numbered(40)
    # One group of 40 copies with more or fewer edits, exact copies, and 30 texts that share a passage.
    return (
        ODD
        + [edited(base, rng.randrange(8), rng) for _ in range(40)]
        + [" ".join(base)] * 5
        + [f"{shared} {numbered(rng.randrange(5, 60), 1000 * i)}" for i in range(1, 31)]
    )


def least_linked(texts):
    sets = []
    for t in texts:
        words = spaced((t or "").translate(LOWER))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


def test_near_copies_match_all_pairs(spark, texts):
    found = near_copies.near_copies(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == least_linked(texts)


def test_crowded_cells_lose_no_link(spark, texts, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    found = near_copies.near_copies(frame(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: r for i, (_, r) in least_linked(texts).items()}


def test_one_document_of_each_group_stays(spark, texts):
    documents = frame(spark, texts)
    kept = near_copies.one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r for _, r in least_linked(texts).values()})


def test_rows_with_no_id_or_a_repeated_one(spark):
    base, other = numbered(60), numbered(50, 900)
    rows = [(None, base), (7, base), (5, base), (9, base + " end"), (9, other), (None, numbered(9, 2000))]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, 5), (7, 5), (5, 5), (9, 5), (9, 9), (None, None)]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.component_id)) for r in found)
    rows = [(1, base), (2, f"{other} {base}"), (2, "short text"), (None, base)]
    kept = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(len(spaced(r.text)) for r in kept) == [2, 50, 60, 60]


def test_repeats_match_every_window(spark, texts):
    first, want = {}, {}
    for i, t in enumerate(texts):
        words = spaced(t)
        for j in range(len(words) - 12):
            first.setdefault(tuple(words[j:j + 13]), i)
        cut = {k for j in range(len(words) - 12) if first[tuple(words[j:j + 13])] < i for k in range(j, j + 13)}
        want[i] = [x for k, x in enumerate(words) if k not in cut]
    documents = frame(spark, texts)
    found = repeats.without_repeats(documents)
    assert found.columns == documents.columns
    assert {r.doc_id: spaced(r.text) for r in found.collect()} == want


def test_anchors_travel_in_few_rows():
    rng = random.Random(5)
    texts = [" ".join(str(rng.random()) for _ in range(2000)) for _ in range(20)]
    part = pa.record_batch([pa.array(range(20), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    packed = repeats._anchors(part, bundles=3)
    assert packed["bundle"].to_pylist() == [0, 1, 2]
    anchors = sum(len(x) for x in packed["anchors"].to_pylist()) // repeats._ANCHOR.itemsize
    assert anchors == 20 * sum(place % 7 in (0, 1, 3) for place in range(1994))


def test_repeats_do_not_depend_on_bundles_or_frequent_anchors(spark, monkeypatch):
    texts = ["a " * 300, "b " + "a " * 40 + "c", " ".join(map(str, range(60))), "x " + " ".join(map(str, range(20, 45))) + " y"]
    documents = frame(spark, texts)
    found = []
    for size in (1 << 22, 64):
        monkeypatch.setattr(repeats, "BUNDLE_BYTES", size)
        found.append({r.doc_id: r.cuts for r in repeats.repeated_passages(documents).collect()})
    assert found[0] == found[1]
    assert sorted(found[0].values()) == [[1, 26], [1, 41]]


def test_difference_covers_have_every_distance():
    assert repeats.difference_cover(7) == [0, 1, 3]
    assert len(repeats.difference_cover(13)) == 4


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "a long, b long")
    roots = dict(components(edges).collect())
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_empty_tables(none):
    assert near_copies.near_copies(none).count() == 0
    assert near_copies.one_of_each(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
