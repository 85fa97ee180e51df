"""Links between vectors in crowded lists, and in few of their dimensions."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from linepulse.llm import vector_dedup


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def test_linking_a_crowded_list_needs_little_memory():
    """All pairs of 3,000 nearly equal vectors are links; they are counted without being held."""
    rng = np.random.default_rng(3)
    vectors = unit(1 + 0.01 * rng.normal(size=(3000, 64)))
    model = SimpleNamespace(value=(*vector_dedup.train(vectors[:500], 1), np.ones((1, 1))))
    both = np.concatenate([vectors, vectors])
    table = pa.table({
        "list": pa.array(np.zeros(6000, np.int32)), "probe": np.arange(6000) >= 3000, "node": np.tile(np.arange(3000), 2),
        "copies": np.ones(6000, np.int64), "vector": pa.array(list(both), pa.list_(pa.float64())),
        "own": np.zeros(6000, np.int32), "probed": pa.array([b"\x80"] * 6000, pa.binary())})
    link = vector_dedup._linker(model, 0.9, 0.2**0.5)
    tracemalloc.start()
    found = link(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["links"].to_pylist() == [2999] * 3000 and set(found["root"].to_pylist()) == {0}
    assert peak < 200e6
    assert link(table.slice(3000)).num_rows == 0


def test_crowded_lists_are_cut_by_their_own_size(spark):
    """List 0 holds and is probed by nearly all vectors, the other 19 by a few."""
    own = [0] * 3000 + [i % 20 for i in range(200)]
    rows = [(i, 1, [float(i)], np.packbits(np.arange(20) == k).tobytes(), k) for i, k in enumerate(own)]
    assigned = spark.createDataFrame(rows, "node long, copies long, vector array<double>, probed binary, own int")
    placed = vector_dedup.place(assigned.withColumn("draw", F.xxhash64("vector")), 20, block=300)
    groups = placed.groupBy("list", "members", "probes", "probe").count().toPandas()
    assert groups["count"].max() < 450
    pairs = groups.pivot(index=["list", "members", "probes"], columns="probe", values="count").fillna(0)
    met = (pairs[True] * pairs[False]).groupby("list").sum()
    assert met.to_dict() == {k: own.count(k) ** 2 for k in range(20)}


def test_links_are_found_among_vectors_of_few_directions(spark):
    """64 dimensions, of which the vectors fill 8, cut into some 300 lists."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(3000, 8))
    near = base + rng.normal(size=base.shape) * rng.uniform(0.1, 0.4, (3000, 1))
    vectors = unit(np.concatenate([base, near]) @ np.linalg.qr(rng.normal(size=(64, 8)))[0].T)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_dedup.link_vectors(frame, list_size=20).orderBy("vec_id").toPandas()
    want = (vectors @ vectors.T >= 0.9).sum(1) - 1
    assert (found.n_links <= want).all() and found.n_links.sum() >= 0.99 * want.sum()
