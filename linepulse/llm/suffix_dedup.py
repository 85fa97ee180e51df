"""Remove long byte strings that occur more than once, with a run-length index.

The surroundings of repeated anchors (see :mod:`linepulse.llm.repeats`) are
indexed in buckets.  Each bucket's text is turned into a Burrows-Wheeler
transform, which falls into few runs when the text repeats itself.  The length
of the longest match with another place is worked out only where a run begins
or ends.  Inside a run it shrinks by one from each position to the next, so one
pass over the text streams the matching statistics of every position from these
samples, and matches of the threshold or more are marked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linepulse.llm.repeats import Repeats, covered, repeated_ranges, runs_of, with_key
from linepulse.llm.rolling import byte_items, text_groups

#: Never occurs in UTF-8, so no match runs over the end of a stretch.
END = 0xFF
RANK_BITS = 21
RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _sorted_ranks(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of (high, low), and each position's dense rank."""
    count = len(high)
    if count < 2**RANK_BITS and (not count or int(high.max()) < 2 ** (64 - 2 * RANK_BITS)):
        bits = np.uint64(RANK_BITS)
        packed = np.sort((high << (bits + bits)) | (low << bits) | np.arange(count, dtype=np.uint64))
        order, keys = (packed & np.uint64(2**RANK_BITS - 1)).astype(np.int64), packed >> bits
        new = keys[1:] != keys[:-1]
    else:
        order = np.lexsort((low, high))
        new = (high[order[1:]] != high[order[:-1]]) | (low[order[1:]] != low[order[:-1]])
    ranks = np.zeros(count, np.uint64)
    ranks[order[1:]] = np.cumsum(new)
    return order, ranks


def suffix_order(data: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The suffix array by prefix doubling, and the ranks by prefixes of each length.

    What follows the text's end is smaller than any byte, so no two suffixes are equal.
    """
    padded = np.zeros(len(data) + 5, np.uint64)
    padded[: len(data)] = data
    padded[: len(data)] += np.uint64(1)
    first = np.zeros(len(data), np.uint64)
    for i in range(5):
        first = first * np.uint64(257) + padded[i: i + len(data)]
    order, ranks = _sorted_ranks(first >> np.uint64(20), first & np.uint64(2**20 - 1))
    length, levels = 5, [(5, ranks)]
    while len(data) and int(ranks.max()) < len(data) - 1:
        after = np.zeros(len(data), np.uint64)
        after[:-length] = ranks[length:] + np.uint64(1)
        order, ranks = _sorted_ranks(ranks, after)
        length *= 2
        levels.append((length, ranks))
    return order, levels


def common_prefix(data: np.ndarray, levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lengths of the common prefixes of the suffixes at ``a`` and ``b``."""
    a, b, shared = a.copy(), b.copy(), np.zeros(len(a), np.int64)

    def advance(step: int, key: np.ndarray) -> None:
        inside = np.flatnonzero((a + step <= len(data)) & (b + step <= len(data)))
        same = inside[key[a[inside]] == key[b[inside]]]
        for x in (a, b, shared):
            x[same] += step

    for length, ranks in reversed(levels):
        advance(length, ranks)
    for _ in range(4):
        advance(1, data)
    return shared


def longest_matches(data: np.ndarray) -> np.ndarray:
    """For every position, the length of its longest match that starts elsewhere."""
    if len(data) < 2:
        return np.zeros(len(data), np.int64)
    order, levels = suffix_order(data)
    transform = data[order - 1]
    ends = np.flatnonzero((transform[1:] != transform[:-1]) | (order[1:] == 0) | (order[:-1] == 0))
    length = common_prefix(data, levels, order[ends], order[ends + 1])
    best, place = np.zeros(len(data), np.int64), np.arange(len(data))
    for sampled, outer in ((order[ends + 1], order[0]), (order[ends], order[-1])):
        value, known = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        value[sampled], known[sampled], known[outer] = length, sampled, outer
        known = np.maximum.accumulate(known)
        best = np.maximum(best, value[known] - (place - known))
    return best


def _resolver(window: int):
    def resolve(bucket: pa.Table) -> pa.Table:
        pieces = bucket["content"].to_pylist()
        text = b"".join(piece + bytes([END]) + i.to_bytes(3, "big") for i, piece in enumerate(pieces))
        data = np.frombuffer(text, np.uint8)
        size = np.array([len(x) for x in pieces], np.int64)
        start = np.cumsum(size + 4) - size - 4
        owner = np.repeat(np.arange(len(pieces)), size + 4)
        left = (start + size)[owner] - np.arange(len(data))
        copied = bucket["copies"].to_numpy()[owner] > 1
        repeated = (left >= window) & (copied | (longest_matches(data) >= window))
        first, last = runs_of(repeated, owner)
        piece = owner[first]
        shift = start[piece] + bucket["before"].to_numpy()[piece]
        taken = pa.array(piece)
        return pa.table({"seed": bucket["seed"].take(taken), "context": bucket["context"].take(taken),
                         "first": (first - shift).astype(np.int32), "last": (last - shift).astype(np.int32)})
    return resolve


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        others = [i for i, name in enumerate(batch.schema.names) if name not in ("text", "ranges")]
        for rows, data, bounds in text_groups(batch["text"]):
            gone = covered(batch["ranges"][rows], rows.stop - rows.start, bounds)
            sums = np.concatenate([[0], np.cumsum(gone)])
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = bounds[:-1][bounds[:-1] < len(gone)]
            begins[heads] = gone[heads]
            spans = np.concatenate([[0], np.cumsum(begins)])
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i)[rows] for i in others), pa.array(np.diff(bounds)),
                 pa.array(np.diff(sums[bounds])), pa.array(np.diff(spans[bounds])),
                 pa.array([hashlib.sha256(x).hexdigest() for x in kept]), pa.array(kept, pa.binary())],
                [*(batch.schema.names[i] for i in others), "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` string that also starts elsewhere.

    Every occurrence goes, the first one too; strings are judged on the input.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and ``kept``, the
    remaining bytes (cutting may split a character, so they are not a string).
    Null texts count as empty; texts shorter than ``min_bytes`` stay whole; equal
    rows count as two places; an empty table gives no rows; other columns of
    ``documents`` are ignored.
    """
    how = Repeats(window=min_bytes, gram=max(1, min_bytes * 21 // 50), resolve=_resolver(min_bytes),
                  items=lambda data, bounds: (byte_items(data), bounds), content=lambda data, bounds: (data, bounds))
    texts = with_key(documents.select("doc_id", "text"))
    found = texts.join(repeated_ranges(texts, how), "text_key", "left").select("doc_id", "text", "ranges")
    return found.mapInArrow(_cut, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {RESULT}")
