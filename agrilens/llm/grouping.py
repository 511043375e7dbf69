"""Reading rows that are sorted by a key, with every key's rows at hand in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LONGEST_GROUP = 1 << 16


def sorted_groups(
    batches: Iterator[pa.RecordBatch], longest: int = LONGEST_GROUP
) -> Iterator[tuple[list[np.ndarray], bool]]:
    """Yield the columns of sorted batches, cut where the first column, the key, changes.

    A key with over ``longest`` rows comes in several parts.  Each part repeats the
    key's first row in front, so it can be compared with the least row of its group;
    the flag says that the first key of a part goes on from the part before.
    """
    held: list[np.ndarray] | None = None
    goes_on = False
    for batch in batches:
        if not batch.num_rows:
            continue
        now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held:
            now = [np.concatenate(pair) for pair in zip(held, now)]
        last = group_starts(now[0])[-1]
        if last:
            yield [c[:last] for c in now], goes_on
            goes_on = False
        held = [c[last:] for c in now]
        if len(held[0]) > longest:
            yield held, goes_on
            held, goes_on = [c[:1] for c in held], True
    if held:
        yield held, goes_on


def group_starts(key: np.ndarray) -> np.ndarray:
    """Where each key starts in a sorted column."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(key)), bool), key[1:] != key[:-1]]))


def group_sizes(starts: np.ndarray, n: int) -> np.ndarray:
    return np.diff(np.append(starts, n))
