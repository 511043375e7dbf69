"""The main text of web pages: articles without menus, adverts and other furniture.

A page is read as a chain of blocks, the pieces of text between tags that start a new line.
A linear-chain conditional random field weighs the elements around each block and its text
against those of its neighbours, and the best chain of labels (Viterbi) says which blocks
belong to the article.  It learns from pages that mark their article themselves, with an
``article`` element.  So that it also reads pages that don't, or that put furniture inside
it, every such page is learned from three times: as it is, with the mark taken from
all blocks, and with the mark on all blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm.shared import settle
from agrilens.llm.words import slices

SAMPLE_PAGES = 300
STEPS = 200
RATE = 0.5
SHRINKAGE = 0.01

# Elements that hold no text of the page, and those that run on within a line.
SILENT = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
NEVER_CLOSED = set("area base br col embed hr img input link meta source track wbr".split())
# What ends an open element of the same kind that lacks its end tag.
ALONE = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# Elements, and words in classes, ids and roles, that name page furniture.
FURNITURE = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "button"}
FURNITURE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer form header "
    "login masthead menu nav navbar navigation newsletter notice pagination popup promo related reply search share sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)

# The weights for "main text" that learning starts from, and falls back to where pages teach nothing.
START = {
    "furniture": -3.0, "furniture name": -3.0, "article": 1.5, "heading": 0.5, "paragraph": 1.0, "list": 1.0,
    "links": -2.0, "short": -0.5, "long": 1.0, "sentence": 0.5, "always": 0.0,
}
_NUMBER = {name: i for i, name in enumerate(START)}
_ARTICLE = 1 << _NUMBER["article"]
_NAME_WORDS = re.compile("[a-z]+")


class _Blocks(HTMLParser):
    """Collects the blocks of a page as (features, text); features are a bit each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = []
        self.silent = 0
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in NEVER_CLOSED:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ALONE.get(tag, ()):
                self.leave(i)
                break
            if self.open[i][0] not in INLINE:
                break
        marks = self.open[-1][1] if self.open else 0
        if tag in FURNITURE:
            marks |= 1 << _NUMBER["furniture"]
        elif tag == "article":
            marks |= _ARTICLE
        for name, value in attrs:
            if name in ("class", "id", "role") and value and not FURNITURE_NAMES.isdisjoint(_NAME_WORDS.findall(value.lower())):
                marks |= 1 << _NUMBER["furniture name"]
        self.open.append((tag, marks))
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.leave(i)
                break

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        self.parts.append(data)
        if any(tag == "a" for tag, _ in self.open[-3:]):
            self.linked += len(data)

    def finish(self) -> None:
        """Take what stands after the last tag."""
        super().close()
        self.end_block()

    def leave(self, i: int) -> None:
        """Close the open elements from number ``i`` on."""
        self.silent -= sum(tag in SILENT for tag, _ in self.open[i:])
        del self.open[i:]

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = next((tag for tag, _ in reversed(self.open) if tag not in INLINE), "")
            words = text.count(" ") + 1
            facts = {
                "heading": len(around) == 2 and around[0] == "h" and around[1].isdigit(),
                "paragraph": around == "p",
                "list": around in ("li", "dt", "dd"),
                "links": 2 * self.linked > len(text),
                "short": words < 4,
                "long": words > 15,
                "sentence": text[-1] in ".!?…。",
                "always": True,
            }
            marks = self.open[-1][1] if self.open else 0
            self.found.append((marks | sum(1 << _NUMBER[name] for name, true in facts.items() if true), text))
        self.parts, self.linked = [], 0


def blocks(html: str | None) -> list[tuple[int, str]]:
    """The blocks of a page in order: features and text, with one space for all white space."""
    reader = _Blocks()
    reader.feed(html or "")
    reader.finish()
    return reader.found


@dataclass
class Field:
    """Weights of the random field: of each feature for main text, and of a change or none between neighbours."""

    weights: np.ndarray
    moves: np.ndarray

    def main(self, features: list[int]) -> list[bool]:
        """Which blocks of one page are main text: the best chain of labels."""
        moves = self.moves.tolist()
        worth = {f: float(_bits(np.array([f]))[0] @ self.weights) for f in set(features)}
        best, came = [0.0, 0.0], []
        for i, f in enumerate(features):
            if i:
                step = [max((best[a] + moves[a][b], a) for a in (0, 1)) for b in (0, 1)]
                came.append((step[0][1], step[1][1]))
                best = [step[0][0], step[1][0]]
            best[1] += worth[f]
        label, found = int(best[1] > best[0]), []
        for before in reversed([(0, 0), *came] if features else []):
            found.append(bool(label))
            label = before[label]
        return found[::-1]


def _bits(features: np.ndarray) -> np.ndarray:
    return (features[..., None] >> np.arange(len(START)) & 1).astype(float)


def fit(pages: list[np.ndarray]) -> Field:
    """Fit a field to the features of pages that mark their article, by gradient ascent on the likelihood."""
    start = np.array(list(START.values()))
    field = Field(start.copy(), np.array([[0.5, -0.5], [-0.5, 0.5]]))
    first_moves = field.moves.copy()
    pages = [p for p in pages if len(p)]
    if not pages:
        return field
    furniture = 1 << _NUMBER["furniture"] | 1 << _NUMBER["furniture name"]
    labels = [((p & _ARTICLE) > 0) & ((p & furniture) == 0) for p in pages] * 3
    pages = [*pages, *(p & ~_ARTICLE for p in pages), *(p | _ARTICLE for p in pages)]
    # Pages of like length are handled side by side.
    order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
    groups = [order[i:i + 64] for i in range(0, len(order), 64)]
    filled = []
    for group in groups:
        longest = len(pages[group[-1]])
        x, y, real = np.zeros((len(group), longest), int), np.zeros((len(group), longest), int), np.zeros((len(group), longest), bool)
        for row, i in enumerate(group):
            n = len(pages[i])
            x[row, :n], y[row, :n], real[row, :n] = pages[i], labels[i], True
        filled.append((_bits(x), y, real))
    total = sum(map(len, pages))
    seen = np.full(len(start) + 4, 1e-8)
    for _ in range(STEPS):
        slope = -SHRINKAGE * np.concatenate([field.weights - start, (field.moves - first_moves).ravel()])
        for x, y, real in filled:
            slope += _slope(field, x, y, real) / total
        seen += slope**2
        step = RATE * slope / np.sqrt(seen)
        field.weights += step[:-4]
        field.moves += step[-4:].reshape(2, 2)
    return field


def _slope(field: Field, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> np.ndarray:
    """The gradient of the log-likelihood: what the labels count less what the field expects (forward-backward)."""
    rows, length = y.shape
    worth = np.zeros((rows, length, 2))
    worth[:, :, 1] = x @ field.weights
    ahead, back = np.zeros((rows, length, 2)), np.zeros((rows, length, 2))
    ahead[:, 0] = worth[:, 0]
    for t in range(1, length):
        step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + field.moves, axis=1) + worth[:, t]
        ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        step = np.logaddexp.reduce(field.moves + (worth[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
        back[:, t] = np.where(real[:, t + 1, None], step, 0)
    whole = np.logaddexp.reduce(ahead[:, -1], axis=1)
    chance = np.exp(ahead[:, :, 1] + back[:, :, 1] - whole[:, None])
    own = np.einsum("rt,rtf->f", np.where(real, y - chance, 0), x)
    pair = ahead[:, :-1, :, None] + field.moves + (worth[:, 1:] + back[:, 1:])[:, :, None, :] - whole[:, None, None, None]
    both = real[:, 1:]
    expected = np.where(both[..., None, None], np.exp(np.minimum(pair, 0)), 0).sum(axis=(0, 1))
    counted = np.bincount((2 * y[:, :-1] + y[:, 1:])[both], minlength=4)
    return np.concatenate([own, counted - expected.ravel()])


def train(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Field:
    """Fit the field on at most ``sample_pages`` whole pages that hold one ``article`` element each.

    The pages with the least hashes of their ``page_id`` and text are taken.  Without such pages
    the field keeps the weights it starts from.
    """
    marked = pages.select("page_id", "html").where(F.regexp_count("html", F.lit("(?i)<article[\\s>]")) == 1)
    # The sample is chosen on narrow rows; only its own pages are read again.
    hashed = marked.select(F.xxhash64("page_id", "html").alias("hash"))
    last = settle(hashed.orderBy("hash").limit(sample_pages)).agg(F.max("hash")).first()[0]
    if last is None:
        return fit([])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[f for f, _ in blocks(h)] for h in batch["html"].to_pylist()]
            yield pa.record_batch([pa.array(found, pa.list_(pa.int32()))], ["features"])

    chosen = marked.where(F.xxhash64("page_id", "html") <= last).dropDuplicates(["page_id", "html"]).select("html")
    rows = chosen.mapInArrow(features, "features array<int>").toArrow()["features"].to_pylist()
    return fit([np.array(r, int) for r in sorted(rows)])


def extracted(pages: DataFrame, field: Field) -> DataFrame:
    """Per row ``page_id``, ``url`` and ``text``: the main blocks of the whole page, joined by an empty line.

    A null or empty page, and one without main text, has the text ``''``.  Character references are
    decoded.  Every row gives a row, whatever it repeats.
    """
    sent = pages.sparkSession.sparkContext.broadcast(field)

    def text(html: str | None) -> str:
        found = blocks(html)
        main = sent.value.main([f for f, _ in found])
        return "\n\n".join(t for (_, t), own in zip(found, main) if own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = pa.array([text(h) for h in part["html"].to_pylist()], pa.string())
                yield pa.record_batch([part["page_id"], part["url"], texts], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
