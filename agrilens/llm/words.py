"""Words of whole texts as arrays: their places, their rows and a 64-bit hash of each.

The operators that look at every word of a corpus work on slices of Arrow
batches.  A slice holds a bounded number of text bytes (one longer text makes a
slice of its own), so memory follows the slice and not the partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

# Bytes that belong to words. Bytes from 0x80 are parts of characters beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# For bytes.translate: lower-case A-Z and turn everything outside words into spaces.
TO_ALPHANUMERIC = bytes(int(b) if ALPHANUMERIC[b] else 0x20 for b in LOWER)

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTES_KEPT = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_HASHED_IN_PLACE = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= _MIX
    x ^= x >> np.uint64(32)
    x *= _MIX
    x ^= x >> np.uint64(32)
    return x


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span of ``data``, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = end - start
    value = mix(eight[start] & _BYTES_KEPT[np.minimum(length, 8)] ^ length.astype(np.uint64) * _ODD)
    todo = np.flatnonzero((length > 8) & (length <= _HASHED_IN_PLACE))
    at = 8
    while todo.size:
        kept = _BYTES_KEPT[np.minimum(length[todo] - at, 8)]
        value[todo] = mix(value[todo] * _ODD ^ eight[start[todo] + at] & kept)
        at += 8
        todo = todo[length[todo] > at]
    for i in np.flatnonzero(length > _HASHED_IN_PLACE):
        value[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]].tobytes())
    return value


@dataclass
class Words:
    """All words of some texts, in order; ``first[r]`` is the first word of text ``r``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.count)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)

    def starts_of(self, size: int) -> np.ndarray:
        """Whether ``size`` words of one text start at each word."""
        left = np.repeat(self.first[1:], self.count) - np.arange(len(self.start))
        return left >= size


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place; the last ones run past the end and mean nothing."""
    n = len(word_hashes)
    total = np.zeros(n, np.uint64)
    factor = 1
    for i in range(min(size, n)):
        factor = factor * int(_ODD) % (1 << 64)
        total[:n - i] += word_hashes[i:] * np.uint64(factor)
    return mix(total)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one entry more than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def find_words(texts: pa.Array, kept: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Find the words of whole texts: the longest runs of ``kept`` bytes. A null text has none."""
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = kept[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = bounds[(bounds > 0) & (bounds < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with about ``most`` bytes of ``column`` at most."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, done + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def by_slice(work: Callable[[pa.RecordBatch], pa.RecordBatch], most: int = SLICE_BYTES) -> Callable:
    """A function for ``mapInArrow`` that applies ``work`` to each slice of ``most`` text bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=most):
                yield work(part)

    return run


def covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges ``start`` to ``end``."""
    change = np.bincount(start, minlength=n + 1).astype(np.int64) - np.bincount(end, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def sums(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The number of marked words in each text."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]
