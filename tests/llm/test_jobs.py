"""The jobs over a folder of tables, against plain Python over the same texts."""

import hashlib
import struct
import zlib
from collections import Counter

import pytest
import tiktoken

from agrilens.llm import bpe, jobs, quality
from helpers_llm import ODD, alphanumeric, numbered, spaced

PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
ITEMS = [("b", numbered(14, 100)), ("a", numbered(10, 101)), ("c", "short, Item"), ("d", None), ("e", "..."), ("10", numbered(25, 3))]
TEXTS = [
    *ODD, f"start {numbered(12, 102)} end", "SHORT item here and a short item", numbered(40), numbered(13), f"{numbered(13)} tail",
    "All rights reserved cc by All Rights Reserved", "GENERAL public license; cc-by", "line one\nline one\n\n x \n x " + numbered(30),
    "a b c d e f g h " * 4 + "#x $% | <tag>", "émile Ünder " * 30,
]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 2 else None, "s", i, "clash") for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
    spark.createDataFrame(rows, schema).write.parquet(folder + "/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(folder + "/benchmark.parquet")
    marks = [(i, 1, int("short" in (t or "").lower())) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    return folder


def rows(found):
    found = found.collect()
    assert sorted(r.doc_id for r in found) == list(range(len(TEXTS)))
    return {r.doc_id: r for r in found}


def windows(words, n):
    return [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]


def held_out(i):
    return zlib.crc32(str(i).encode()) % 4 == 2


def test_benchmark_leaks(spark, tables):
    items = {name: alphanumeric(text) for name, text in ITEMS}
    for i, r in rows(jobs.benchmark_leaks(spark, tables)).items():
        words, hit, named = alphanumeric(TEXTS[i]), set(), set()
        for name, own in items.items():
            size = min(10, len(own))
            wanted = set(windows(own, size)) if own else set()
            for at, window in enumerate(windows(words, size) if own else []):
                if window in wanted:
                    hit |= set(range(at, at + size))
                    named.add(name)
        digest = sha(",".join(sorted(named)))
        assert tuple(r)[1:6] == (len(words), len(hit), len(named), digest, bool(hit)), i


def test_quality_verdicts(spark, tables):
    for i, r in rows(jobs.quality_verdicts(spark, tables)).items():
        text, words = TEXTS[i] or "", spaced(TEXTS[i])
        lines = text.split("\n")
        again = sum(bool(spaced(line)) and line in lines[:n] for n, line in enumerate(lines))
        count = Counter(windows(words, 8))
        repeated = {k for at, x in enumerate(windows(words, 8)) if count[x] > 1 for k in range(at, at + 8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        symbols = sum(c in "#*$%&|<>" for c in text)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), symbols, again, len(repeated), failed), i
        assert not (failed and r.kept)
        assert quality.CURRENT in quality.POLICIES


def test_token_digests_and_lengths(spark, tables):
    with open(bpe.vocabulary_file(), "rb") as file:
        ranks = bpe.Vocabulary(file.read()).ranks
    encoder = tiktoken.Encoding("same", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = [encoder.encode_ordinary(t or "") for t in TEXTS]
    for i, r in rows(jobs.token_digests(spark, tables)).items():
        assert tuple(r) == (i, len(ids[i]), sha(struct.pack(f"<{len(ids[i])}I", *ids[i])), sha(TEXTS[i] or ""))
    for r in jobs.token_length_histogram(spark, tables).collect():
        assert r.tokens_truncated == sum(min(len(x), r.n_tokens) for x in ids)


def test_document_shards(spark, tables):
    found = rows(jobs.document_shards(spark, tables))
    for i, r in found.items():
        data = (TEXTS[i] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert 0 <= r.shard < 16 and r.grown_shard in (r.shard, 16)
    for shard in range(16):
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_licence_notices(spark, tables):
    for i, r in rows(jobs.licence_notices(spark, tables)).items():
        words = alphanumeric(TEXTS[i])
        places = [(at, label) for phrase, label in PHRASES.items() for at, x in enumerate(windows(words, len(phrase))) if x == phrase]
        at = [p for p, _ in places]
        labels = sorted({label for _, label in places})
        assert tuple(r)[1:6] == (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(labels)), i
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_passages_removed(spark, tables):
    first = {}
    for i, text in enumerate(TEXTS):
        for window in windows(spaced(text), 13):
            first.setdefault(window, i)
    for i, r in rows(jobs.passages_removed(spark, tables)).items():
        words = spaced(TEXTS[i])
        cut = {k for at, x in enumerate(windows(words, 13)) if first[x] < i for k in range(at, at + 13)}
        assert tuple(r) == (i, len(words), len(cut), sha(" ".join(x for k, x in enumerate(words) if k not in cut))), i


def test_models_never_learn_from_texts_held_out(spark, tables, work):
    languages, scores = rows(jobs.document_languages(spark, tables)), rows(jobs.toxicity_scores(spark, tables))
    for i in range(len(TEXTS)):
        assert languages[i].held_out == scores[i].held_out == held_out(i)
        assert (languages[i].lang_pred == "und") == (not any(c.isalpha() for c in TEXTS[i] or ""))
        assert 0 <= languages[i].score <= 1 and scores[i].predicted == int(scores[i].score >= 0.3)
    # The same texts with other labels where they are held out give the same scores.
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{work}/{name}.parquet")
    marks = spark.read.parquet(f"{tables}/labels.parquet").collect()
    turned = [(r.doc_id, r.quality, 1 - r.toxic if held_out(r.doc_id) else r.toxic) for r in marks]
    spark.createDataFrame(turned, "doc_id long, quality int, toxic int").write.parquet(f"{work}/labels.parquet")
    assert {i: r.score for i, r in rows(jobs.toxicity_scores(spark, work)).items()} == {i: r.score for i, r in scores.items()}
