"""Find words that repeat periodically, as in a text stuck in a loop, and cut each run to one period.

A run is a longest stretch of words in which every word equals the one ``period``
places before it.  Runs are found while a stretch is read word by word:

1. A suffix automaton of the stretch gives the tree of its repeated word
   sequences: the way from a prefix's state to the root lists the prefix's suffixes.
2. As in a link-cut tree, reading a word accesses that way and makes it one path,
   coloured with the word's place.  The pieces of older paths on the way tell where
   these suffixes ended last.
3. If a suffix of ``length`` words ended ``distance`` words ago and ``length`` is
   no less than ``distance``, the two form a square.  The longest one reaches back
   to the start of its run, and the last place that sees it is the run's end.

A text is read so only where a run can be.  All 5-word sequences of a run recur
within its period, so stretches whose nearest recurrences are too far apart for
their length are passed over; that takes one sort per group of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linepulse.llm.rolling import running_sum, stretch_hash, text_groups, text_words

GRAM = 5
#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
RESULT = ("n_words long, runs array<struct<start: long, length: long, period: long>>, "
          "collapsed_text string, collapsed_sha256 string")
BLANKS = bytes(32 if 9 <= i <= 13 else i for i in range(256))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Each state's longest sequence and suffix link, and the state of every prefix; 0 is the root."""
    longest, link, after = [0], [-1], [{}]
    prefixes, last = [], 0
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        after.append({})
        at = last
        while at >= 0 and word not in after[at]:
            after[at][word] = state
            at = link[at]
        if at >= 0:
            known = after[at][word]
            if longest[known] > longest[at] + 1:
                split = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[known])
                after.append(after[known].copy())
                link[known] = split
                while at >= 0 and after[at].get(word) == known:
                    after[at][word] = split
                    at = link[at]
                known = split
            link[state] = known
        prefixes.append(state)
        last = state
    return longest, link, prefixes


def runs_in(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of a sequence, in order."""
    longest, up, prefixes = suffix_automaton(words)
    # Paths are splay trees with shallow states on the left; their roots hold the colour and lead up to the next path.
    left, right, colour = ([0] * len(up) for _ in range(3))

    def rotate(node: int, parent: int) -> None:
        above = up[parent]
        if left[parent] == node:
            moved = left[parent] = right[node]
            right[node] = parent
        else:
            moved = right[parent] = left[node]
            left[node] = parent
        if moved:
            up[moved] = parent
        up[parent], up[node] = node, above
        if left[above] == parent:
            left[above] = node
        elif right[above] == parent:
            right[above] = node
        colour[node] = colour[parent]

    def splay(node: int) -> None:
        while True:
            parent = up[node]
            if left[parent] != node and right[parent] != node:
                return
            above = up[parent]
            if left[above] == parent or right[above] == parent:
                if (left[above] == parent) == (left[parent] == node):
                    rotate(parent, above)
                else:
                    rotate(node, parent)
                    parent = up[node]
            rotate(node, parent)

    up[0], ends = 0, {}
    for place, node in enumerate(prefixes, 1):
        below = 0
        while node:
            splay(node)
            if right[node]:
                colour[right[node]] = colour[node]
            right[node] = below
            if colour[node]:
                distance = place - colour[node]
                size = longest[node] + distance
                if size >= LEAST_PERIODS * distance and size >= LEAST_WORDS:
                    ends[place - size, distance] = place
            below, node = node, up[node]
        colour[below] = place
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def candidate_stretches(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Stretches that hold every run of a group of texts, apart from each other and each within one text."""
    if len(words) < GRAM:
        return []
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(text[: len(words) - GRAM + 1] == text[GRAM - 1:])
    key = stretch_hash(running_sum(words), at, at + GRAM)
    order = np.argsort(key, kind="stable")
    same = (key[order[1:]] == key[order[:-1]]) & (text[at[order[1:]]] == text[at[order[:-1]]])
    again, before = at[order[1:][same]], at[order[:-1][same]]
    sort = np.argsort(again)
    again, distance = again[sort], (again - before)[sort]
    if not len(again):
        return []
    head = np.flatnonzero(np.append(True, (np.diff(again) != 1) | (np.diff(text[again]) != 0)))
    count = np.diff(np.append(head, len(again)))
    room = count + GRAM - 1
    close = (LEAST_PERIODS - 1) * np.minimum.reduceat(distance, head) <= room
    head, count, room = head[close], count[close], room[close]
    first = np.maximum(again[head] - room // (LEAST_PERIODS - 1), bounds[text[again[head]]])
    merged: list[tuple[int, int]] = []
    for start, end in sorted(zip(first.tolist(), (again[head] + room).tolist())):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _collapser(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        others = [i for i, name in enumerate(batch.schema.names) if name != "text"]
        for rows, data, bounds in text_groups(batch["text"]):
            starts, ends, words, edges = text_words(data, bounds)
            found: list[list[dict]] = [[] for _ in edges[1:]]
            gone = np.zeros(len(words), bool)
            for first, last in candidate_stretches(words, edges):
                text = int(np.searchsorted(edges, first, "right")) - 1
                numbers = np.unique(words[first:last], return_inverse=True)[1].tolist()
                for start, length, period in runs_in(numbers):
                    found[text].append({"start": first + start - int(edges[text]), "length": length, "period": period})
                    gone[first + start + period: first + start + length] = True
            collapsed, digests = [], []
            for i, text in enumerate(batch["text"][rows].to_pylist()):
                piece = data[bounds[i]: bounds[i + 1]].tobytes()
                if found[i]:
                    stay = edges[i] + np.flatnonzero(~gone[edges[i]: edges[i + 1]])
                    joined = b" ".join([piece[a:b] for a, b in zip((starts[stay] - bounds[i]).tolist(),
                                                                   (ends[stay] - bounds[i]).tolist())])
                    text = joined.decode()
                else:
                    joined = b" ".join(piece.translate(BLANKS).split())
                collapsed.append(text)
                digests.append(hashlib.sha256(joined).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i)[rows] for i in others), pa.array(np.diff(edges)), pa.array(found, RUNS),
                 pa.array(collapsed, pa.string()), pa.array(digests)],
                [*(batch.schema.names[i] for i in others), "n_words", "runs", "collapsed_text", "collapsed_sha256"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find the periodic runs of every text, and leave one period of each.

    A run has at least 6 words and 4 of its smallest periods, and no neighbouring word
    continues it.  Words are runs of characters other than space, tab and the line
    breaks 10 to 13, compared unchanged.  Adds ``n_words``; ``runs``, each with
    ``start`` (a word's number from 0), ``length`` and ``period``, by start and period;
    ``collapsed_text``, the text itself if it has no run, else the words that no run
    holds after its first period, joined by single spaces; and ``collapsed_sha256``, of
    the words left joined by single spaces.  ``text`` is dropped.

    Null texts have no words and stay null; repeated rows are treated alike; an empty
    table gives no rows; other columns pass through, except those named like the new
    ones, which are replaced.  A periodic stretch takes about half a kilobyte of memory
    per word while it is read; other text takes no more than its group.
    """
    own = documents.drop("n_words", "runs", "collapsed_text", "collapsed_sha256")
    schema = [f"`{field.name}` {field.dataType.simpleString()}" for field in own.schema if field.name != "text"]
    return own.mapInArrow(_collapser, ", ".join([*schema, RESULT]))
