"""Winnowed fingerprints: which sequences are chosen, and what shared text guarantees."""

import random
import re

from linepulse.llm.fingerprints import fingerprint_documents, hashes, likeness


def fingerprints(spark, texts, **sizes):
    frame = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, fingerprint int")
    return {r.doc_id: [(x["hash"], x["place"]) for x in r.fingerprint] for r in fingerprint_documents(frame, **sizes).collect()}


def test_every_window_keeps_its_rightmost_minimum(spark):
    """With a window of one every sequence is chosen; from these hashes the rule can be worked out plainly."""
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["a", "b", "c", "dé", "e" * 40], k=rng.choice([1, 2, 3, 9, 60]))) for _ in range(80)] + ["", None, " \t"]
    every, chosen = fingerprints(spark, texts, window=1), fingerprints(spark, texts, window=8)
    for doc, text in enumerate(texts):
        words, values = re.findall(r"[^\x20\x09-\x0D]{1,16}", text or ""), every[doc]
        assert [place for _, place in values] == list(range(max(len(words) - 2, min(len(words), 1))))
        grams = {tuple(words[i:i + 3]): value for i, (value, _) in enumerate(values)}
        assert all(grams[tuple(words[i:i + 3])] == value for i, (value, _) in enumerate(values))
        signed = [((value ^ 2**35) - 2**35, -place) for value, place in values]
        windows = [signed[i:i + 8] for i in range(max(1, len(signed) - 7))] if signed else []
        assert chosen[doc] == [(value % 2**36, -place) for value, place in dict.fromkeys(map(min, windows))]


def test_shared_words_share_a_hash(spark):
    rng = random.Random(2)
    shared = [str(rng.random()) for _ in range(10)]
    texts = [" ".join([str(rng.random()) for _ in range(n)] + shared + [str(rng.random()) for _ in range(7)]) for n in range(30)]
    found = fingerprints(spark, texts)
    common = set.intersection(*({value for value, _ in own} for own in found.values()))
    assert common


def test_likeness(spark):
    rows = [("a b c d e", "a b c d e"), ("", None), ("a b c", "x y z"), ("a", "")]
    frame = spark.createDataFrame(rows, "text string, other string")
    both = fingerprint_documents(fingerprint_documents(frame).withColumnsRenamed({"fingerprint": "one", "text": "first", "other": "text"}))
    assert [r[0] for r in both.select(likeness(hashes("one"), hashes("fingerprint"))).collect()] == [1.0, 1.0, 0.0, 0.0]
    assert fingerprint_documents(frame.limit(0)).count() == 0
