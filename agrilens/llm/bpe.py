"""Byte-level byte-pair encoding by dynamic programming over prefixes.

An encoding is right exactly when every two neighbouring tokens are what their joined
bytes encode to.  So every prefix of a piece of text has one last token that fits the
encoding of what stands before it.  ``Prefixes`` keeps that last token for each prefix:
appending bytes extends the table, an edit only computes the places from the edit on,
and walking back from the end gives the tokens of any prefix.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from agrilens.llm.words import slices

# How texts are split before encoding: contractions, then letters, digits or other signs with
# at most one space in front, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# How many encoded pieces and pairs of tokens a worker remembers, at about 150 bytes each: the latest
# ones, and as many before them.
PIECES, PAIRS = 250_000, 250_000


class Recent(dict):
    """A dictionary of bounded size that forgets what has not been asked for in a while."""

    def __init__(self, most: int):
        super().__init__()
        self.most = most
        self.older: dict = {}

    def __missing__(self, key):
        """Called for what is not among the latest entries: an older one moves up, an unknown one is None."""
        value = self.older.get(key)
        if value is not None:
            self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value


class Vocabulary:
    """Tokens by rank, as in a file of lines ``<base64 of the token> <rank>``."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self._split = regex.compile(SPLIT)
        self._fits = Recent(PAIRS)
        self._whole: dict[int, bool] = {}
        self._pieces = Recent(PIECES)

    def merged(self, data: bytes) -> list[int]:
        """Encode by its definition: join the neighbours of least rank until none can be joined."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = [data[i:i + 1] for i in range(len(data))]
        joined = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (least := min(joined)) < none:
            i = joined.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(joined):
                joined[i] = rank(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand next to each other in an encoding."""
        fits = self._fits[left, right]
        if fits is None:
            joined = self.tokens[left] + self.tokens[right]
            fits = not (joined in self.ranks and self.whole(self.ranks[joined])) and self.merged(joined) == [left, right]
            self._fits.keep((left, right), fits)
        return fits

    def whole(self, token: int) -> bool:
        """Whether joining the bytes of a token gives the token itself."""
        if token not in self._whole:
            self._whole[token] = self.merged(self.tokens[token]) == [token]
        return self._whole[token]

    def encode(self, text: str) -> bytes:
        """The tokens of a whole text as little-endian 32-bit numbers."""
        pieces, found = self._pieces, []
        for piece in self._split.findall(text):
            ids = pieces[piece]
            if ids is None:
                data = piece.encode()
                ids = [self.ranks[data]] if data in self.ranks else Prefixes(self, data).tokens()
                ids = struct.pack(f"<{len(ids)}I", *ids)
                if len(piece) <= 64:
                    pieces.keep(piece, ids)
            found.append(ids)
        return b"".join(found)

    def forget(self) -> None:
        """Free the encoded pieces, which take the most memory; the next text fills them again."""
        self._pieces = Recent(PIECES)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


class Prefixes:
    """The last token of the encoding of each prefix of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Lengthen the piece; what is known of its prefixes stays."""
        v, last, done = self.vocabulary, self.last, len(self.data)
        self.data = data = self.data + more
        rank, known = v.ranks.get, v._fits.get
        for end in range(done + 1, len(data) + 1):
            for start in range(end - 1, max(0, end - v.longest) - 1, -1):
                token = rank(data[start:end])
                if token is None:
                    continue
                if not start:
                    fits = v.whole(token)
                elif (fits := known((last[start - 1], token))) is None:
                    fits = v.fits(last[start - 1], token)
                if fits:
                    last.append(token)
                    break

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Replace the bytes from ``start`` to ``end``; prefixes before ``start`` are kept."""
        rest = new + self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(rest)

    def tokens(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes, all by default."""
        found, at = [], len(self.data) if end is None else end
        while at:
            found.append(self.last[at - 1])
            at -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


def vocabulary_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The path of a vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Per row ``doc_id``, ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` holds the tokens as little-endian unsigned 32-bit numbers, and ``decoded`` the
    bytes that they decode to.  Text that looks like a special token is plain text.  An
    empty or null text has no tokens.
    """

    def both(vocabulary: Vocabulary, texts: list[str]) -> list[list]:
        ids = [vocabulary.encode(t) for t in texts]
        return [[len(i) // 4 for i in ids], ids, [vocabulary.decode(i) for i in ids]]

    return _mapped(documents, path, both, "n_tokens long, ids binary, decoded binary")


def digests(documents: DataFrame, path: str | None = None) -> DataFrame:
    """As ``encoded``, with the SHA-256 of ``ids`` and of ``decoded`` in their place."""

    def hashed(vocabulary: Vocabulary, texts: list[str]) -> list[list]:
        ids = [vocabulary.encode(t) for t in texts]
        decoded = (vocabulary.decode(i) for i in ids)
        return [[len(i) // 4 for i in ids], *([hashlib.sha256(x).hexdigest() for x in column] for column in (ids, decoded))]

    return _mapped(documents, path, hashed, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def counted(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Per row ``doc_id`` and ``n_tokens``."""
    return _mapped(documents, path, lambda v, texts: [[len(v.encode(t)) // 4 for t in texts]], "n_tokens long")


@lru_cache(maxsize=1)
def _vocabulary(lines: bytes) -> Vocabulary:
    """Kept between the tasks of a worker."""
    return Vocabulary(lines)


def _mapped(documents: DataFrame, path: str | None, columns: Callable, schema: str) -> DataFrame:
    """``doc_id`` and what ``columns`` makes of the texts; the vocabulary goes to each executor once."""
    with open(path or vocabulary_file(), "rb") as file:
        sent = documents.sparkSession.sparkContext.broadcast(file.read())
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent.value)
        for batch in batches:
            for part in slices(batch):
                made = columns(vocabulary, [t or "" for t in part["text"].to_pylist()])
                yield pa.record_batch([part["doc_id"], *map(pa.array, made)], ["doc_id", *names])
        # The worker lives on and may next run a task that needs the memory.
        vocabulary.forget()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {schema}")
