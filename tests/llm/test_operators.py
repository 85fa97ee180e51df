"""Search, archives, packing, mixing and classifiers on small made-up tables with odd rows."""

import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linepulse.llm.jobs import default_tokenizer
from linepulse.llm.language_id import identify_language
from linepulse.llm.mixing import mix_sources
from linepulse.llm.packing import binary_lengths, pack_documents
from linepulse.llm.sampling import fold
from linepulse.llm.tables import read_table
from linepulse.llm.top_k import exact_top_k
from linepulse.llm.toxicity import score_toxicity
from linepulse.llm.vector_dedup import link_vectors
from linepulse.llm.warc import read_archives, read_record, write_archives

ODD_TEXTS = [None, "", " \n", "a", "a", "Éa b's 12 <|endoftext|>", "word " * 9000, "x" * 5000]
#: Words whose letters or marks the tokenizer cuts, joins or changes in uncommon ways, made up for the tests.
ODD_WORDS = ["İstanbul Σας ΣΑΣ. J̌a ﬁne שּׁalom", "don't o'clock, a.b c.. d!? 12ab x\x00y \u3000b\u00a0c", "אַ אַ, E\u0301t\u00e9. \u0301a ⅷ ª ǅ ŉ. ẞ"]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-40, 40, (300, 20))
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1, 2]), (902, [3])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = frame.where("vec_id % 30 = 0").withColumnRenamed("vec_id", "query_id")
    found = exact_top_k(asked, frame, k=7, query_block=4, candidate_block=90).orderBy("query_id", "rank").collect()
    full = {i: np.pad(v, (0, 20 - len(v))) for i, v in rows if i is not None and v and None not in v}
    want = [(q, rank, i, s) for q in range(0, 300, 30) for rank, (s, i) in enumerate(
        [(-n, i) for n, i in sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:7]], 1)]
    assert [tuple(r) for r in found] == want
    assert exact_top_k(asked, frame.limit(0)).count() == 0


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 300
    rows = [(1, "http://a/b c", long), (2, None, long), (3, "x\r\ny", "short"), (4, "u", "short"), (5, "u", None), (9, "u", long)]
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), written=datetime(2025, 1, 1))
    found = {r.page_id: r for r in read_archives(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 3: ("response", None), 4: ("response", None), 5: ("response", None), 9: ("response", None)}
    for page, _, html in rows:
        assert found[page].payload_bytes == len((html or "").encode())
        assert found[page].record_type == "revisit" or bytes(found[page].payload).decode() == (html or "")
    for entry in index.collect():
        assert read_record(entry.path, entry.frame, entry.start)["page_id"] == entry.page_id


def test_packing_keeps_every_token(spark):
    texts = ODD_TEXTS + ODD_WORDS
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(frame, default_tokenizer(), longest=1024).orderBy("doc_id", "start").collect()
    plain = Tokenizer.from_file(default_tokenizer())
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for doc, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == doc]
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.length for p in own] == binary_lengths(len(ids), 1024)


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(4)
    rows = [(i, f"s{i % 4}" if i % 5 else None, "w " * int(rng.integers(0, 90))) for i in range(800)]
    rows += [(900, "big", "w " * 60000), (901, "s1", None), (None, "s1", "a b c")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).toPandas()
    assert len(found) == len(rows) and (found.taken <= 3 * found["size"]).all()
    by = found.groupby("source", dropna=False).agg(target=("target", "first"), size=("size", "sum"), taken=("taken", "sum"))
    assert by.target.sum() == pytest.approx(by["size"].sum()) and (by.target <= 3 * by["size"] + 1e-6).all()
    shared = by.drop(index="big")
    assert (abs(shared.taken - shared.target) <= 0.02 * shared.target + 5).all()


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing again and again what full sources leave, as one would by hand."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[name] for name in full)
        share = {name: rest * weight[name] / sum(weight[n] for n in names if n not in full) for name in names if name not in full}
        over = {name for name, target in share.items() if target > most * sizes[name]}
        if not over:
            return share | {name: most * sizes[name] for name in full}
        full |= over


def test_mix_draws_equal_rows_one_by_one(spark):
    """A thousand rows equal in id, source and text, beside other sources."""
    rows = [(7, "a", "w " * 20)] * 1000 + [(i, "b", "w " * (i % 50)) for i in range(400)] + [(1, "c", "w " * 300), (2, None, "w")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).toPandas()
    assert len(found) == len(rows)
    by = found.assign(source=found.source.where(found.source.notna(), None)).groupby("source", dropna=False)
    want = plain_targets({None if name != name else name: int(own["size"].sum()) for name, own in by})
    for name, own in by:
        name = None if name != name else name
        assert own.target.iloc[0] == pytest.approx(want[name])
        assert abs(own.taken.sum() - want[name]) <= own["size"].max()
    drawn = found[(found.source == "b") & (found.copies > found.copies.min())]
    assert drawn["size"].mean() > found[found.source == "b"]["size"].mean()


def test_held_out_accuracy(spark, data_root):
    location = os.path.join(data_root, "sf0.1")
    documents = read_table(spark, location, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, location, "labels").select("doc_id", "toxic")
    examples = documents.join(labels.where(fold("doc_id", 5) != 0), "doc_id")
    scored = score_toxicity(documents, examples).join(labels.where(fold("doc_id", 5) == 0), "doc_id").toPandas()
    right = (scored.toxicity >= 0.5) == (scored.toxic == 1)
    assert right[scored.toxic == 1].mean() > 0.85 and right[scored.toxic == 0].mean() > 0.97
    named = identify_language(documents, documents.where(fold("doc_id", 4) != 2)).where(fold("doc_id", 4) == 2)
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


def test_classifiers_on_odd_texts(spark):
    frame = spark.createDataFrame([(i, t, "en") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, lang string")
    none = frame.select("text", F.lit(1).alias("toxic"), "lang").limit(0)
    assert {r.lang_pred for r in identify_language(frame, none).collect()} == {"und"}
    assert [r.lang_pred for r in identify_language(frame, frame).orderBy("doc_id").collect()][:4] == ["und"] * 3 + ["en"]
    assert all(0 <= r.toxicity < 0.5 for r in score_toxicity(frame, none).collect())


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(150, 32))
    near = base[rng.integers(0, 30, 250)] + rng.normal(size=(250, 32)) * rng.uniform(0.02, 0.35, (250, 1))
    vectors = np.concatenate([base, near, base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [1.0])]
    found = {r.vec_id: r for r in link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), list_size=40).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = ((unit @ unit.T) >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert len(found) == len(rows) and (got <= want).all() and got.sum() >= 0.9 * want.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (900, 901, 902, 903))
