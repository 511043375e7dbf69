import zlib
from collections import Counter

import pytest
import tiktoken

from agrilens.llm import bpe, contamination, language, lengths, licences, quality, sharding, toxicity
from helpers_llm import ODD, alphanumeric, frame, none, numbered, spaced


def test_benchmark_passages_are_found_in_any_number_of_blocks(spark, none):
    items = [("a", numbered(14, 100)), ("b", "Only Four words here"), ("c", None), ("d", " . "), (None, numbered(11, 2))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    documents = frame(spark, [*ODD, "x only four, words HERE y " + numbered(12, 103), numbered(9, 100)])
    whole = contamination.find_leaks(documents, benchmark).collect()
    blocks = contamination.find_leaks(documents, benchmark, block_windows=2).collect()
    assert sorted(whole) == sorted(blocks)
    found = {r.doc_id: r for r in whole}
    last = found[len(ODD)]
    assert (last["items"], last.spans, last.n_hit) == (["a", "b"], [1, 5, 6, 17], 15)
    assert found[5].n_hit == 11 and found[5]["items"] == []
    assert found[len(ODD) + 1].n_hit == 0
    assert all(r.n_words == len(alphanumeric(t)) for r, t in zip(sorted(whole), ODD))
    cut = {r.doc_id: r.text for r in contamination.without_leaks(documents, benchmark).collect()}
    assert alphanumeric(cut[len(ODD)]) == ["x", "y", "w114"] and cut[0] is None
    assert contamination.find_leaks(none, benchmark).count() == 0
    assert contamination.find_leaks(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_quality_ledger_and_policies(spark, none):
    texts = [*ODD, "same line here\n" * 6 + numbered(40), "a# b$ " * 3 + numbered(10)]
    book = quality.ledger(frame(spark, texts)).cache()
    for r in book.collect():
        words = spaced(texts[r.doc_id])
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        twice = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(twice))
        assert bool(r.failed & quality.mask(quality.BASE)) == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
    rules = quality.POLICIES[quality.CURRENT]
    effect = {r.rule: r for r in quality.ablation(book, rules).collect()}
    for rule in rules:
        without = [x for x in rules if x != rule]
        gained = book.where(quality.passes(without)).count() - book.where(quality.passes(rules)).count()
        assert effect[rule].alone == gained
        assert effect[rule].failing == book.where(~quality.passes([rule])).count()
    assert quality.ledger(none).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    with open(bpe.vocabulary_file(), "rb") as file:
        return bpe.Vocabulary(file.read())


def test_tokens_match_the_reference_encoder_and_decode(spark, vocabulary, none):
    want = tiktoken.Encoding("same", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = [*ODD, "it's  two   spaces \n\n x\n", "<|endoftext|> 日本語 🙂🙂 naïve 12345", " " * 300 + "é" * 200]
    for r in bpe.encoded(frame(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        assert list(memoryview(bytes(r.ids)).cast("I")) == want.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    assert bpe.encoded(none).count() == 0


def test_prefixes_can_be_appended_and_edited(vocabulary):
    table = bpe.Prefixes(vocabulary, b"unbeliev")
    table.append(b"ableness")
    assert table.tokens() == vocabulary.merged(b"unbelievableness")
    assert table.tokens(9) == vocabulary.merged(b"unbelieva")
    table.edit(2, 4, b"kn")
    assert table.tokens() == vocabulary.merged(b"unknlievableness")


def test_lengths_answer_every_limit(spark):
    sizes = [3, 3, 7, 0, 12]
    rows = spark.createDataFrame([(n,) for n in [*sizes, None]], "n_tokens long")
    histogram = lengths.length_histogram(rows)
    for r in histogram.collect():
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in sizes)
        assert r.tokens_whole == sum(n for n in sizes if n <= r.n_tokens)
        assert r.share_within == pytest.approx(sum(n <= r.n_tokens for n in sizes) / 5)
    assert lengths.truncated_total(histogram, 5).first()[0] == 16
    assert lengths.length_histogram(rows.limit(0)).count() == 0


def test_shards(spark, none, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 100)
    placed = sharding.sharded(frame(spark, ODD + ["x"] * 2000)).toPandas()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert set(placed.shard) == set(range(16)) and placed.groupby("shard").size().min() > 70
    assert set(placed.grown_shard[placed.grown_shard != placed.shard]) == {16}
    assert placed.set_index("doc_id").text_crc32[4] == zlib.crc32(ODD[4].encode())
    assert sharding.sharded(none).count() == 0


def test_licences(spark, none):
    texts = [*ODD, "All rights reserved. CC-BY, cc by cc by", "Relaesed under the MIT licence", "released over there"]
    found = {r.doc_id: r for r in licences.scan(frame(spark, texts)).collect()}
    exact, close = found[len(ODD)], found[len(ODD) + 1]
    assert [(p.label, p.first_word) for p in exact.phrases] == [("cc-by", 3), ("cc-by", 5), ("cc-by", 7), ("reserved", 0)]
    assert [(n.label, n.first_word, n.last_word) for n in close.notices] == [("mit", 0, 4)] and close.notices[0].errors > 0
    assert not found[len(ODD) + 2].notices and not found[0].phrases
    assert licences.scan(none).count() == 0


def test_languages_of_texts_not_trained_on(spark, none):
    # Made-up languages: each draws its syllables from its own list.
    syllables = {"aa": ["ka", "ti", "mo", "re"], "bb": ["sch", "ung", "ein", "lich"]}
    text = lambda lang, i: " ".join(syllables[lang][(i + j) % 4] + syllables[lang][(i * j) % 4] for j in range(30))
    languages = ["aa", "bb"] * 20
    labelled = frame(spark, [text(x, i) for i, x in enumerate(languages)], lang=languages)
    models = language.train(labelled)
    found = language.identified(frame(spark, [*ODD, text("aa", 99), text("bb", 98)]), models).collect()
    named = {r.doc_id: r for r in found}
    assert [named[len(ODD) + i].lang_pred for i in (0, 1)] == ["aa", "bb"]
    assert {i for i, r in named.items() if r.lang_pred == "und"} == {0, 1, 2, len(ODD) - 1}
    assert all(0 <= r.score <= 1 for r in found)
    alone = language.identified(frame(spark, ["ka"]), models).first()
    among = frame(spark, ["", "ka", None, "12", "ti mo", "ka", ""]).coalesce(1)
    same = language.identified(among, models).where("doc_id IN (1, 5)").collect()
    assert {r.bits for r in same} == {alone.bits}
    empty = language.train(labelled.limit(0))
    assert {r.lang_pred for r in language.identified(labelled, empty).collect()} == {"und"}
    assert language.identified(none, models).count() == 0


def test_languages_are_learned_from_every_text(spark):
    # Made-up texts: each is a letter of its own.
    letters = [chr(0x4E00 + i) for i in range(2000)]
    models = language.train(frame(spark, letters, lang=["aa"] * len(letters)))
    assert set(map(ord, letters)) <= set(models.alone[0].tolist())


def test_toxicity_of_texts_not_trained_on(spark, none):
    # Made-up insults stand for what the labels mark.
    toxic = [int(i % 5 == 0) for i in range(300)]
    labelled = frame(spark, [numbered(20, i * 7 % 90) + (" You ZORK!" if t else "") for i, t in enumerate(toxic)], toxic=toxic)
    weights = toxicity.train(labelled, labelled)
    documents = frame(spark, [*ODD, "hello zork there", "hello there"])
    scores = {r.doc_id: r.score for r in toxicity.scored(documents, weights).collect()}
    assert scores[len(ODD)] >= toxicity.THRESHOLD > scores[len(ODD) + 1]
    assert scores[0] == scores[1] and len(weights.places) < 200
    assert toxicity.without_toxic(documents, weights).count() == len(ODD) + 1
    for few in (labelled.limit(0), labelled.where("doc_id IN (1, 5)")):
        # A model that has seen hardly any label rejects nothing.
        assert toxicity.without_toxic(labelled, toxicity.train(labelled, few)).count() == labelled.count()
    assert toxicity.scored(none, weights).count() == 0
