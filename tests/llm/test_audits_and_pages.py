import hashlib
import math
from collections import Counter
from itertools import permutations

import pytest

from agrilens.llm import centroids, filter_audit, jobs, main_text
from helpers_llm import ODD, none, numbered, spaced

NAV = '<nav><ul><li><a href="/a">News</a></li><li><a href="/b">About us</a></li></ul></nav>'
END = "<footer>&copy; example.com</footer></body></html>"


def page(article):
    return f'<html><head><title>t</title><script>var x="</p><p>no";</script></head><body>{NAV}<div class="ad">Buy this now.</div>{article}{END}'


def save(df, work, name):
    df.write.parquet(f"{work}/{name}.parquet")


def test_articles_of_pages(spark, work):
    text = "<p>A paragraph &amp; its\n  {}&nbsp;words, which go on for quite a while so that it counts as text."
    marked = [page(f"<article><h1>Title {i}</h1>{text.format(i) * (1 + i % 4)}</article>") for i in range(40)]
    plain = page(
        f"<div><h1>Own title</h1>{text.format('x')}<aside>Read more</aside><form><label>Your mail</label></form>{text.format('y')}</div>"
        '<section id="comments"><p>A comment that a reader wrote about this article, at some length.</section>'
    )
    odd = [None, "", "   ", "<p", "<!-- never closed", "<b>" * 3000 + "deep", plain, page("")]
    rows = [(i, "u", h, "clash") for i, h in enumerate(marked + odd)] + [(0, None, marked[0], "clash")]
    save(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), work, "pages")
    found = jobs.page_texts(spark, work).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    got = {r.page_id: r.text for r in found}
    line = "A paragraph & its {} words, which go on for quite a while so that it counts as text."
    for i in range(40):
        assert got[i] == "\n\n".join([f"Title {i}"] + [line.format(i)] * (1 + i % 4))
    assert [got[40 + i] for i in range(5)] == [""] * 5 and got[47] == ""
    assert got[46] == "\n\n".join(["Own title", line.format("x"), line.format("y")])
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extracted(empty, main_text.train(empty)).count() == 0


def brute_clusters(rows):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:8]
    centres = [v for _, v in start]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
    for _ in range(10):
        own = {}
        for _, v in kept:
            own.setdefault(near(v)[1], []).append(v)
        centres = [[sum(x) // len(own[k]) for x in zip(*own[k])] if k in own else c for k, c in enumerate(centres)]
    placed = {i: near(v) for i, v in kept}
    inertia = Counter()
    for d, k in placed.values():
        inertia[k] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (k, d, inertia[k], sum(inertia.values()), digest[k]) for i, (d, k) in placed.items()}


@pytest.mark.parametrize("n", [0, 3, 150])
def test_clusters_match_whole_number_means(spark, work, n):
    vector = lambda i: [math.sin(i % 50 * j + i % 3 * 5) / 4 for j in range(64)]
    odd = [None, [], [1.0] * 63, [None] + [0.0] * 63, [float("nan")] + [0.0] * 63, [float("inf")] + [0.0] * 63]
    rows = [(i, vector(i)) for i in range(n)] + [(1000 + i, v) for i, v in enumerate(odd)]
    save(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int"), work, "embeddings")
    found = jobs.embedding_clusters(spark, work).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == brute_clusters(rows)


def brute_audit(documents, labels):
    found = Counter()
    texts = {}
    for i, text, _ in documents:
        texts[text or ""] = min(i, texts.get(text or "", i))
    for i, text, source in documents:
        text = text or ""
        words = spaced(text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text), "E": texts[text] < i,
        }
        good, toxic = labels.get(i, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            there = True
            for step, name in enumerate(order, 1):
                gone = there and fails[name]
                counts = {"kept": there and not fails[name], "removed": gone, "redundant": fails[name] and not there,
                          "unique_fails": fails[name] and sum(fails.values()) == 1, "good_lost": gone and good == 1, "toxic_lost": gone and toxic == 1}
                for what, true in counts.items():
                    found[source or "", order, step, what] += bool(true)
                found[source or "", name, "shapley"] += gone
                there = there and not fails[name]
    return found


def test_filters_in_every_order_match_single_steps(spark, work):
    long = numbered(250)
    texts = [*ODD, long, long, long, long + " #", "Big " * 300, "same " * 300, long + " X Y Z" * 9, numbered(260), None]
    documents = [(i, t, [None, "a", "b"][i * i % 3]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, len(texts), 2)}
    save(spark.createDataFrame([(*d, 5) for d in documents], "doc_id long, text string, source string, n int"), work, "documents")
    save(spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"), work, "labels")
    found = jobs.filter_interactions(spark, work).collect()
    want = brute_audit(documents, labels)
    assert len(found) == 600 * len({s or "" for _, _, s in documents})
    for r in found:
        for what in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[what] == want[r.part, r.filter_order, r.step, what], (r, what)
        assert r.shapley == want[r.part, r.filter_order[r.step - 1], "shapley"]


def test_filter_audit_of_odd_tables(spark, none):
    labels = spark.createDataFrame([(1, None, 1), (1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(none.withColumn("source", none.text), labels).count() == 0
    rows = [(None, "x", "s"), (None, "x", "s"), (1, "x", "s"), (1, "x", "s"), (2, "x", "s")]
    found = filter_audit.audit(spark.createDataFrame(rows, "doc_id long, text string, source string"), labels)
    first = found.where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed) == (4, 1)
    assert found.where("filter_order = 'ABCDE' AND step = 1").first().toxic_lost == 2
