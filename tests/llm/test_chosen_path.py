"""The similarity join and components against brute force on small made-up texts."""

import random
import re

import numpy as np
import pytest

from linepulse.llm import chosen_path
from linepulse.llm.components import components, local_roots


def near_copies(seed, groups=12, largest=9):
    """Made-up texts: groups of near copies, texts that share a passage, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for g in range(groups):
        base = rng.choices(words, k=rng.choice([6, 30, 120, 300]))
        for _ in range(rng.randint(1, largest)):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append(" ".join(own))
    passage = " ".join(rng.choices(words, k=20))
    rows += [passage + " " + " ".join(rng.choices(words, k=60)) for _ in range(20)]
    rows += ["", None, None, "one", "one", "two words", "  \t", rows[0], rows[0]]
    return list(enumerate(rows, 10))


def brute(rows, threshold=0.8):
    sets = {}
    for i, text in rows:
        w = re.findall(r"\S+", text or "")
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: [j for j in sets if j != i and sets[i] and sets[j]
                 and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9] for i in sets}
    label = {i: i for i in sets}
    for _ in sets:
        label = {i: min([label[i], *(label[j] for j in links[i])]) for i in sets}
    return {i: (len(links[i]), label[i], label[i] == i) for i in sets}


@pytest.mark.parametrize("split, block", [(300, 1500), (3, 1500), (300, 4)])
def test_join_matches_brute_force(spark, monkeypatch, split, block):
    monkeypatch.setattr(chosen_path, "SPLIT_ABOVE", split)
    monkeypatch.setattr(chosen_path, "BLOCK", block)
    rows = near_copies(5)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_links, r.class_id, r.kept) for r in chosen_path.similar_documents(frame).collect()}
    assert found == brute(rows)


def test_rows_without_id_are_kept(spark):
    frame = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    found = {(r.doc_id, r.n_links, r.class_id, r.kept) for r in chosen_path.similar_documents(frame).collect()}
    assert found == {(None, 0, None, True), (3, 1, 3, True), (4, 1, 3, False)}
    assert chosen_path.similar_documents(frame.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    rng = np.random.default_rng(1)
    order = rng.permutation(60)
    links = [(int(a), int(b)) for a, b in zip(order[:-1], order[1:]) if a % 17] + [(5, 5)]
    want = local_roots(60, *(np.array(x) for x in zip(*links)))
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found.get(i, i) == want[i] for i in range(60))
