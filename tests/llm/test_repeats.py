"""Repeated stretches against brute force over small corpora built here."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from linepulse.llm import repeats
from linepulse.llm.seed_extend import remove_repeated_words
from linepulse.llm.suffix_dedup import longest_matches, remove_repeated_bytes


def corpus(seed):
    """Made-up texts: copies, near copies, shared passages, runs of one letter, odd characters."""
    rng = random.Random(seed)
    words = ["ab", "c", "dé", "eff", "g—h", "ij", "k", "lmn", "\x1cq", "zz z"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t ", "  "]) for _ in range(n))

    shared = [text(30) for _ in range(3)]
    rows = [text(rng.randint(0, 60)) for _ in range(40)]
    rows += [text(rng.randint(0, 20)) + rng.choice(shared) + text(rng.randint(0, 20)) for _ in range(25)]
    rows += rows[:6] + [rows[3] + "tail", "head " + rows[4], "a" * 150, "aaa " * 70, "", " ", None, None, "x", shared[0] * 3]
    rows.append(text(3000) + shared[1])
    return [(i, t) for i, t in enumerate(rows)]


def brute(sequences, window):
    """Per sequence, which items are covered by a window that also starts elsewhere."""
    seen = Counter(tuple(s[i:i + window]) for s in sequences for i in range(len(s) - window + 1))
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - window + 1):
            if seen[tuple(s[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        yield gone


@pytest.mark.parametrize("crowded", [4000, 2])
def test_bytes_match_brute_force(spark, crowded, monkeypatch):
    monkeypatch.setattr(repeats.Repeats, "__init__", _with_limit(repeats.Repeats.__init__, crowded))
    rows = corpus(1)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in remove_repeated_bytes(frame, min_bytes=50).collect()}
    data = [(t or "").encode() for _, t in rows]
    assert len(found) == len(rows)
    for (doc, _), raw, gone in zip(rows, data, brute(data, 50)):
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert (found[doc].n_bytes, found[doc].n_removed, found[doc].n_spans) == (len(raw), sum(gone), spans)
        assert found[doc].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert bytes(found[doc].kept) == kept


@pytest.mark.parametrize("crowded", [4000, 2])
def test_words_match_brute_force(spark, crowded, monkeypatch):
    monkeypatch.setattr(repeats.Repeats, "__init__", _with_limit(repeats.Repeats.__init__, crowded))
    rows = corpus(2)
    frame = spark.createDataFrame([(i, t, i, None) for i, t in rows], "doc_id long, text string, n_words long, ranges string")
    found = {r.doc_id: r for r in remove_repeated_words(frame, min_words=12).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    assert len(found) == len(rows)
    for (doc, text), own, gone in zip(rows, words, brute(words, 12)):
        kept = " ".join(w for w, g in zip(own, gone) if not g)
        assert (found[doc].n_words, found[doc].n_removed) == (len(own), sum(gone))
        assert found[doc].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert found[doc].kept_text == (kept if any(gone) else text)


def _with_limit(init, limit):
    def run(self, **fields):
        init(self, **fields | {"most_contexts": limit})
    return run


def test_repeated_and_null_ids(spark):
    """Rows without an id, or sharing one, are told apart by their texts."""
    one, two = "p q r s t u v w " * 2, "other words that no one else has in this table at all"
    rows = [(None, one), (None, two), (7, one), (7, two + " more"), (7, "short")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.n_words, r.n_removed) for r in remove_repeated_words(frame, min_words=10).collect())
    assert found == [(1, 0), (12, 12), (13, 12), (16, 16), (16, 16)]


def test_many_equal_rows(spark):
    """Rows equal in id and text are two places each, and cost no more than their number."""
    rows = [(1, " ".join(map(str, range(400))))] * 5000 + [(2, " ".join(map(str, range(100, 900))))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in remove_repeated_words(frame).select("doc_id", "n_removed").distinct().collect()} == {(1, 400), (2, 300)}
    assert remove_repeated_bytes(frame).where("n_removed = n_bytes").count() == 5000


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(frame).count() == 0
    assert remove_repeated_words(frame).count() == 0


def test_equal_texts_of_the_least_length(spark):
    """Two texts that are one window each, so that their bucket ends in zero bytes."""
    frame = spark.createDataFrame([(1, "ab" * 100), (2, "ab" * 100), (3, "ab" * 99)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_bytes(frame).collect()} == {1: 200, 2: 200, 3: 0}


def test_longest_matches():
    rng = np.random.default_rng(3)
    cases = [rng.integers(0, letters, size) for letters, size in ((2, 300), (4, 1), (1, 40), (3, 500))]
    for data in [*cases, np.append(cases[0], [0, 0, 0]), np.full(30, 255)]:
        data, size = data.astype(np.uint8), len(data)
        text = data.tobytes()
        want = [max((k for j in range(size) if j != i for k in [_common(text, i, j)]), default=0) for i in range(size)]
        assert longest_matches(data).tolist() == want


def _common(text, i, j):
    k = 0
    while max(i, j) + k < len(text) and text[i + k] == text[j + k]:
        k += 1
    return k
