"""Near-duplicate vectors by product quantisation with an exact rerank.

Coarse centroids cut the vectors into inverted lists.  What is left after taking a
vector's centroid away is coded subspace by subspace, with the number of the nearest
codeword.  Every vector probes the lists that can hold its partners.  There its
distances to all members are sums of table entries, one per subspace; members that
are too far even with their coding error taken off are passed over, and the others
are compared exactly.  A link that only one end finds counts for both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.components import components, local_roots
from linepulse.llm.tables import keep

SUBSPACES = 8
CODEWORDS = 128
#: Most members, and most probes, of a list that meet in one task, but for chance.
BLOCK = 40_000
#: Pairs of a probe and a member that are looked at in one go.
PAIRS = 2_000_000
#: Probing reaches this many standard deviations of a partner's displacement, see ``probing_margins``.
REACH = 2.5
ASSIGNED = "node long, copies long, vector array<double>, draw long, own int, probed binary"
SIZES = "list int, members long, probes long"
PLACES = "list int, members int, probes int, probe boolean, node long, copies long, vector array<double>, own int, probed binary"
LINKS = "node long, root long, links long"


def k_means(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Up to ``count`` centroids of the points."""
    centers = points[rng.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = ((centers**2).sum(1) - 2 * points @ centers.T).argmin(1)
        total = np.zeros_like(centers)
        np.add.at(total, nearest, points)
        size = np.bincount(nearest, minlength=len(centers))
        centers[size > 0] = total[size > 0] / size[size > 0, None]
    return centers


def train(sample: np.ndarray, lists: int, seed: int = 1) -> tuple[np.ndarray, list[np.ndarray]]:
    """Coarse centroids, and the codewords of each subspace of the residuals."""
    rng = np.random.default_rng(seed)
    centers = k_means(sample, lists, rng)
    residual = sample - centers[((centers**2).sum(1) - 2 * sample @ centers.T).argmin(1)]
    return centers, [k_means(part, CODEWORDS, rng) for part in np.array_split(residual, SUBSPACES, axis=1)]


def _nearest(vectors: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances to all centroids, less the vector's own square, and the nearest centroid."""
    distance = (centers**2).sum(1) - 2 * vectors @ centers.T
    return distance, distance.argmin(1)


def _apart(centers: np.ndarray) -> np.ndarray:
    """Distances between the centroids."""
    square = (centers**2).sum(1)
    return np.sqrt(np.maximum(square[:, None] + square - 2 * centers @ centers.T, 1e-12))


def probing_margins(sample: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """How far from the plane between two centroids a vector still probes the other list, in radii.

    Partners in two lists lie on both sides of the plane half way between the
    centroids, together no farther from it than their displacement reaches along the
    plane's normal.  One of them is within half a radius, so a margin of one half
    misses nothing.  Where vectors spread over many dimensions less will do: along a
    normal, displacements are taken to deviate by the share that the sampled vectors
    of both lists show, and at least as if all dimensions took part evenly.
    """
    own = _nearest(sample, centers)[1]
    along, length = np.zeros((len(centers), len(centers))), np.zeros(len(centers))
    for i, center in enumerate(centers):
        residual = sample[own == i] - center
        along[i] = ((residual @ (centers - center).T) ** 2).sum(0)
        length[i] = (residual**2).sum()
    share = (along + along.T) / np.maximum((length[:, None] + length) * _apart(centers) ** 2, 1e-12)
    return np.minimum(REACH * np.sqrt(np.maximum(share, 1 / sample.shape[1])), 0.5)


def _probes(vectors: np.ndarray, centers: np.ndarray, margins: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own list, and which lists it probes: those whose border is near."""
    distance, own = _nearest(vectors, centers)
    crossing = (distance - distance.min(1)[:, None]) / (2 * _apart(centers)[own])
    near = crossing <= margins[own] * radius + 1e-9
    near[np.arange(len(own)), own] = True
    return own, near


def _assigner(model, radius: float):
    """Add each vector's own list, and a bit for every list it probes."""
    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                vectors = np.array(part["vector"].flatten()).reshape(len(part), -1)
                own, near = _probes(vectors, model.value[0], model.value[2], radius)
                probed = pa.array([bits.tobytes() for bits in np.packbits(near, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own.astype(np.int32)), probed],
                                                 [*part.schema.names, "own", "probed"])
    return run


def _probed(bits: pa.Array, lists: int) -> np.ndarray:
    """Which lists each vector probes, from the bits that ``_assigner`` gives."""
    packed = np.frombuffer(b"".join(bits.to_pylist()), np.uint8).reshape(len(bits), (lists + 7) // 8)
    return np.unpackbits(packed, axis=1, count=lists).astype(bool)


def _counter(lists: int):
    def run(batches):
        members, probes = np.zeros(lists, np.int64), np.zeros(lists, np.int64)
        for batch in batches:
            members += np.bincount(batch["own"].to_numpy(), minlength=lists)
            for i in range(0, len(batch), 2000):
                probes += _probed(batch["probed"].slice(i, 2000), lists).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(lists, dtype=np.int32)), pa.array(members), pa.array(probes)],
                                         ["list", "members", "probes"])
    return run


def _dealt(row: np.ndarray, target: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and their lists, repeated for each of the list's blocks, and the blocks."""
    times = blocks[target]
    block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return np.repeat(row, times), np.repeat(target, times), block


def _placer(member_blocks: np.ndarray, probe_blocks: np.ndarray):
    """Send every member of a list to all blocks of its probes, and every probe to all blocks of its members."""
    def run(batches):
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                draw = part["draw"].to_numpy()
                member, own, met = _dealt(np.arange(len(part)), part["own"].to_numpy(), probe_blocks)
                probe, target, meets = _dealt(*np.nonzero(_probed(part["probed"], len(member_blocks))), member_blocks)
                row, place = np.concatenate([member, probe]), np.concatenate([own, target])
                members = np.concatenate([draw[member] % member_blocks[own], meets])
                probes = np.concatenate([met, draw[probe] % probe_blocks[target]])
                for some in (slice(i, i + 20_000) for i in range(0, len(row), 20_000)):
                    take = pa.array(row[some])
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(x[some].astype(np.int32)) for x in (place, members, probes)),
                         pa.array(np.arange(len(row))[some] >= len(member)),
                         *(part[name].take(take) for name in ("node", "copies", "vector", "own", "probed"))],
                        ["list", "members", "probes", "probe", "node", "copies", "vector", "own", "probed"])
    return run


def place(assigned: DataFrame, lists: int, block: int = BLOCK) -> DataFrame:
    """The members and probes of every list, in groups of about ``block`` of each at most.

    A group has one ``list``, one block of its ``members`` and one of its ``probes``.
    Lists are cut by their own counted sizes, so a crowded one makes more groups, not larger ones.
    """
    sizes = (assigned.mapInArrow(_counter(lists), SIZES).groupBy("list")
             .agg(F.sum("members").alias("members"), F.sum("probes").alias("probes")).orderBy("list").toArrow())
    return assigned.mapInArrow(_placer(*(1 + sizes[name].to_numpy() // block for name in ("members", "probes"))), PLACES)


def table_distances(queries: np.ndarray, codes: np.ndarray, books: list[np.ndarray]) -> np.ndarray:
    """Squared distances from queries to coded members, summed from one table per subspace."""
    total = np.zeros((len(queries), len(codes)), np.float32)
    for part, book, code in zip(np.array_split(queries, len(books), axis=1), books, codes.T):
        table = ((part[:, None, :] - book[None]) ** 2).sum(2).astype(np.float32)
        total += table[:, code]
    return total


def _close_pairs(vectors: np.ndarray, probe: np.ndarray, member: np.ndarray, near: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs marked in ``near`` whose cosine is ``least`` or more, compared exactly."""
    left, right = np.nonzero(near)
    if len(left) > near.size // 16:
        cosine = (vectors[probe] @ vectors[member].T)[left, right]
    else:
        cosine = np.einsum("ij,ij->i", vectors[probe[left]], vectors[member[right]])
    close = cosine >= least
    return probe[left[close]], member[right[close]]


def _linker(model, least: float, radius: float):
    def link(table: pa.Table) -> pa.Table:
        centers, books, _ = model.value
        field = {name: table[name].to_numpy() for name in ("probe", "node", "copies", "own")}
        vectors = np.array(table["vector"].combine_chunks().flatten()).reshape(len(table), -1)
        member, probe = np.flatnonzero(~field["probe"]), np.flatnonzero(field["probe"])
        center = centers[table["list"][0].as_py()]
        # A member that probes the other's list finds the link there; for one that does not, it counts here.
        finds = np.zeros((len(table), len(centers)), bool)
        finds[member] = _probed(table["probed"].take(pa.array(member)), len(centers))
        residual = vectors[member] - center
        parts = np.array_split(residual, len(books), axis=1)
        codes = np.stack([((book**2).sum(1) - 2 * part @ book.T).argmin(1) for part, book in zip(parts, books)], 1)
        coded = np.concatenate([book[code] for book, code in zip(books, codes.T)], 1)
        limit = (radius + np.sqrt(((residual - coded) ** 2).sum(1)) + 1e-3) ** 2
        nodes, row = np.unique(field["node"], return_inverse=True)
        root, links = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
        step = min(500, 1 + PAIRS // (1 + len(member)))
        for some in (probe[i: i + step] for i in range(0, len(probe), step)):
            near = table_distances(vectors[some] - center, codes, books) <= limit
            x, y = _close_pairs(vectors, some, member, near, least)
            a, b = row[x], row[y]
            x, y, a, b = (part[a != b] for part in (x, y, a, b))
            links += np.bincount(a, field["copies"][y], len(nodes)).astype(np.int64)
            alone = ~finds[y, field["own"][x]]
            links += np.bincount(b[alone], field["copies"][x[alone]], len(nodes)).astype(np.int64)
            new = root[a] != root[b]
            if new.any():
                root = local_roots(len(nodes), root[a[new]], root[b[new]])[root]
        used = np.flatnonzero((links > 0) | (root != np.arange(len(nodes))))
        return pa.table({"node": nodes[used], "root": nodes[root[used]], "links": links[used]})
    return link


def link_vectors(vectors: DataFrame, least_cosine: float = 0.9, sample: int = 12_000, list_size: int = 400) -> DataFrame:
    """Each vector's links and group among vectors of nearly the same direction.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``vec_id, n_links`` (other
    vectors found with a cosine of ``least_cosine`` or more), ``component_id`` (the
    smallest ``vec_id`` reachable over links) and ``kept`` (whether it is the vector's
    own).  The index is trained on about ``sample`` vectors and holds all of them, in
    lists of about ``list_size``, at most one list per 20 sampled vectors.  No link is
    below the threshold; recall is measured in the tests.

    Equal vectors are indexed once and count as links of each other.  Vectors that are
    null, empty, of zero length, or hold a null or non-finite component link with
    nothing, and so do those not of the most common number of dimensions, and rows
    without ``vec_id``.  Rows that share an id share a component.  An empty table gives
    no rows.
    """
    spark = vectors.sparkSession
    plain = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (plain.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite).withColumn("length", length)
              .where("length > 0").select("vec_id", F.transform("vector", lambda x: x / F.col("length")).alias("vector")))
    nodes = keep(usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-nodes")
    sizes = nodes.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    indexed = nodes.where(F.size("vector") == sizes["size"]).select("node", "copies", "vector", F.xxhash64("vector").alias("draw"))
    draw = F.pmod(F.xxhash64("node"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    drawn = indexed.where(draw * sizes["count"] < sample).select("vector").toArrow()["vector"].combine_chunks()
    drawn = np.array(drawn.flatten()).reshape(len(drawn), -1) if len(drawn) else np.eye(1, sizes["size"])
    lists = max(1, min(sizes["count"] // list_size, len(drawn) // 20))
    centers, books = train(drawn, lists)
    model = spark.sparkContext.broadcast((centers, books, probing_margins(drawn, centers)))
    radius = (2 - 2 * least_cosine) ** 0.5
    assigned = keep(indexed.mapInArrow(_assigner(model, radius), ASSIGNED), "vector-lists")
    found = keep(place(assigned, len(centers)).groupBy("list", "members", "probes")
                 .applyInArrow(_linker(model, least_cosine, radius), LINKS), "vector-links", (assigned,))

    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    known = keep(known.where("n_links > 0"), "vector-known", (nodes, found))
    component = F.coalesce("component_id", "vec_id")
    linked = usable.join(known, "vector").select("vec_id", "n_links", "component_id").distinct()
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
