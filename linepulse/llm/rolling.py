"""Rolling hashes and winnowed anchors over whole batches of texts, in numpy.

A batch is one long sequence (bytes, or one number per word) with the bounds
of its texts.  A stretch's hash depends on its content alone, so equal
stretches hash alike wherever they stand.  Hashes are polynomials modulo 2^64
with an odd, hence invertible, base: one running sum serves every stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
POSITION_BITS = 28
#: Texts are handled in groups of about so many bytes, to bound a task's memory.
GROUP_BYTES = 500_000


class _Powers:
    """The base's powers and their inverses, as far as needed; copies sent to tasks start empty."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return _Powers, ()

    def upto(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < length:
            steps = np.full((2, length + length // 4), [[BASE], [pow(BASE, -1, 2**64)]], np.uint64)
            steps[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(steps, axis=1)
        return self.up[:length], self.down[:length]


_powers = _Powers()


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that nearby inputs give unrelated outputs."""
    x = values.astype(np.uint64) + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sum(items: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`stretch_hash` takes any stretch's hash."""
    total = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * _powers.upto(len(items) + 1)[0][:-1], out=total[1:])
    return total


def stretch_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``[start, end)`` of the summed sequence."""
    return (total[ends] - total[starts]) * _powers.upto(len(total))[1][starts]


def byte_items(data: np.ndarray) -> np.ndarray:
    """One scrambled 64-bit number per byte."""
    return mix(np.arange(256))[data]


def text_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a string column into groups: rows, their UTF-8 bytes, and each text's bounds.

    Nulls count as empty.  A text longer than ``limit`` forms a group of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        own = bounds[first: last + 1]
        yield slice(first, last), data[own[0]: own[-1]], own - own[0]
        first = last


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than space and the controls 9 to 13."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def text_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a group of texts: starts, ends, a hash each, and each text's bounds in words.

    A word that runs over the end of one text into the next is cut there.
    """
    starts, ends = word_bounds(data)
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    if len(inner) and len(starts):
        at = np.searchsorted(starts, inner, "right") - 1
        cut = np.unique(inner[(at >= 0) & (starts[at] < inner) & (ends[at] > inner)])
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    hashes = mix(stretch_hash(running_sum(byte_items(data)), starts, ends) + (ends - starts).astype(np.uint64))
    return starts, ends, hashes, np.searchsorted(starts, bounds)


def anchors(items: np.ndarray, bounds: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, ...]:
    """The winnowed anchor of every window of ``window`` items inside one text.

    A window's anchor is its gram of ``gram`` items with the smallest scrambled
    hash, the leftmost of equals; so equal windows have the same anchor at the
    same place, wherever they stand.  Returns, for each anchor and text, the
    anchor's position and hash, and the first and last start of its windows.
    """
    count = len(items) - window + 1
    if count <= 0:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    total = running_sum(items)
    at = np.arange(len(items) - gram + 1)
    hashes = mix(stretch_hash(total, at, at + gram))
    low = np.uint64(2**POSITION_BITS - 1)
    best = (hashes & ~low) | at.astype(np.uint64)
    width, span = 1, window - gram + 1
    while width < span:
        step = min(width, span - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    starts = np.arange(count)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:count]
    starts = starts[starts + window <= ends]
    chosen = (best[starts] & low).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(chosen) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return chosen[first], hashes[chosen[first]], starts[first], starts[last[: len(first)]]
