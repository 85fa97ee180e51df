"""Periodic runs against brute force on made-up texts."""

import hashlib
import random

from linepulse.llm.periodic_runs import collapse_runs


def brute_runs(words):
    """Every stretch of at least 6 words and 4 smallest periods that no neighbour continues."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smallest = not any(s <= start and s + n >= start + length for s, n, _ in found)
            if end > start and length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def texts():
    rng = random.Random(8)
    for _ in range(300):
        words = []
        while len(words) < rng.choice([0, 5, 30, 120]):
            if words and rng.random() < 0.6:
                period = rng.randint(1, min(15, len(words)))
                for _ in range(rng.randint(1, 5 * period)):
                    words.append(words[-period])
            else:
                words += rng.choices(["a", "bé", "c\x1c", "dd", str(rng.random())], k=3)
        yield words


def test_runs_match_brute_force(spark):
    cases = [*texts(), ["x"] * 5000, ["x"] * 5, [*"abcdefg"] * 900]
    rows = [(i, rows_text, "mine") for i, rows_text in enumerate("\n".join(words) for words in cases)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in collapse_runs(frame).collect()}
    assert len(found) == len(rows)
    for doc, words in enumerate(cases):
        runs = brute_runs(words)
        assert [tuple(run) for run in found[doc].runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        assert found[doc].n_words == len(words)
        assert found[doc].collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert found[doc].collapsed_text == (kept if runs else rows[doc][1])


def test_texts_without_words(spark):
    frame = spark.createDataFrame([(1, None), (1, None), (None, " \n"), (2, "")], "doc_id long, text string")
    assert [(r.n_words, r.runs) for r in collapse_runs(frame).collect()] == [(0, [])] * 4
    assert collapse_runs(frame.limit(0)).count() == 0
