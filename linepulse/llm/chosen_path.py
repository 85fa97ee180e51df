"""Find documents with similar word shingles by a chosen-path join.

Every document's set of shingles is split recursively: a run samples shingles with
a chance that falls with the set's size, and documents that sampled the same one
share a bucket.  Crowded buckets are split again by further sampled shingles.  The
buckets left are compared by brute force, and runs repeat until a pair at the
threshold shares a bucket with the target recall.

A bucket too large for one task is compared in blocks.  Pairs found are not
listed: a bucket returns how many links each document has, counting each pair in
one bucket only, and the spanning stars that hold its classes together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.components import components, local_roots
from linepulse.llm.rolling import mix, running_sum, stretch_hash, text_groups, text_words
from linepulse.llm.tables import keep

#: Shingle hashes keep so many bits; the rest of 64 number the texts of a group while sorting.
SET_BITS = 50
SETS = "size int, set_key binary, paths array<struct<path: long, next: array<int>>>"
MEMBERS = "bucket long, path long, block int, node long, copies long, size int, paths array<long>, members binary"
LINKS = "node long, root long, links long"
#: Buckets above this are split by further shingles.
SPLIT_ABOVE = 1000
#: Documents of one bucket that are compared at a time.
BLOCK = 1500
#: Shingles that one task compares at a time, as bytes.
TASK_BYTES = 8_000_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Groups of texts: rows, their distinct shingle hashes sorted per text, and the texts' bounds.

    A text of fewer than ``words`` words has all its words as one shingle.
    """
    for rows, data, bounds in text_groups(texts):
        _, _, hashes, edges = text_words(data, bounds)
        total = running_sum(hashes)
        text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        start = np.arange(len(hashes))
        end = np.minimum(start + words, edges[text + 1]) if len(start) else start
        whole = (end - start == words) | (start == edges[text])
        found = mix(stretch_hash(total, start[whole], end[whole]) + (end - start)[whole].astype(np.uint64))
        for first in range(0, len(edges) - 1, 2 ** (64 - SET_BITS)):
            last = min(first + 2 ** (64 - SET_BITS), len(edges) - 1)
            inside = (text[whole] >= first) & (text[whole] < last)
            packed = np.unique(((text[whole][inside] - first).astype(np.uint64) << np.uint64(SET_BITS))
                               | (found[inside] >> np.uint64(64 - SET_BITS)))
            owner = (packed >> np.uint64(SET_BITS)).astype(np.int64)
            yield (slice(rows.start + first, rows.start + last), packed & np.uint64(2**SET_BITS - 1),
                   np.searchsorted(owner, np.arange(last - first + 1)))


def _sampled(hashes: np.ndarray, size: np.ndarray, seed: np.ndarray | int, expected: float) -> np.ndarray:
    """Which shingles a set of the given size samples: ``expected`` of them on average."""
    draw = mix(hashes ^ mix(np.array([seed], np.uint64))) >> np.uint64(11)
    return draw < np.minimum(expected / size, 1) * 2.0**53


def _path_finder(words: int, runs: int, per_run: float, next_expected: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, hashes, bounds in shingle_sets(batch["text"], words):
                sizes = np.diff(bounds)
                size = np.repeat(sizes, sizes)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes, seed))]) for seed in (1, 2)]
                keys = np.stack([(s[bounds[1:]] - s[bounds[:-1]]) for s in sums], 1)
                paths = [[] for _ in sizes]
                text = np.repeat(np.arange(len(sizes)), sizes)
                picked = [np.flatnonzero(_sampled(hashes, size, turn, per_run)) for turn in range(runs)]
                for turn, at in enumerate(picked):
                    for i, path in zip(at.tolist(), mix(hashes[at], turn + 100)):
                        own = hashes[bounds[text[i]]: bounds[text[i] + 1]]
                        deeper = own[_sampled(own, np.int64(len(own)), path, next_expected)]
                        paths[text[i]].append({"path": path.astype(np.int64), "next": (mix(deeper ^ path) >> np.uint64(32)).astype(np.uint32).view(np.int32)})
                kind = pa.list_(pa.struct([("path", pa.int64()), ("next", pa.list_(pa.int32()))]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], pa.array(sizes.astype(np.int32)),
                     pa.array([key.tobytes() for key in keys], pa.binary()), pa.array(paths, kind)],
                    ["doc_id", "size", "set_key", "paths"])
    return run


def _member_rows(words: int):
    """The shingle sets of documents, once for every bucket and pair of blocks they are in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, copies = batch["node"].to_numpy(), batch["copies"].to_numpy()
            places = batch["places"].to_pylist()
            for rows, hashes, bounds in shingle_sets(batch["text"], words):
                out = []
                for i in range(rows.start, rows.stop):
                    own = hashes[bounds[i - rows.start]: bounds[i - rows.start + 1]]
                    paths = sorted(place["path"] for place in places[i])
                    for place in places[i]:
                        blocks = -(-place["n"] // BLOCK)
                        block = int(mix(nodes[i: i + 1])[0] % np.uint64(blocks))
                        for other in range(blocks):
                            pair = min(block, other) * blocks + max(block, other)
                            bucket = int(mix(np.array([place["path"]]), pair)[0].astype(np.int64)) if blocks > 1 else place["path"]
                            out.append((bucket, place["path"], block, nodes[i], copies[i], len(own), paths, own.astype(np.uint32).tobytes()))
                columns = zip(*out) if out else [[]] * 8
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(columns, kinds)],
                    ["bucket", "path", "block", "node", "copies", "size", "paths", "members"])
    return run


def _shared(owner: np.ndarray, items: np.ndarray, count: int) -> np.ndarray:
    """How many items each two of ``count`` owners have in common."""
    order = np.argsort(items, kind="stable")
    items, owner = items[order], owner[order]
    new = np.concatenate([[True], items[1:] != items[:-1]]) if len(items) else np.zeros(0, bool)
    number = np.cumsum(new) - 1
    often = np.bincount(number)[number] > 1 if len(items) else new
    column, owner = np.cumsum((new & often)[often]) - 1, owner[often]
    total = np.zeros((count, count), np.float32)
    step = max(1, 16_000_000 // max(count, 1) // 4)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (low, low + step))
        matrix = np.zeros((count, min(step, int(column[-1]) + 1 - low)), np.float32)
        matrix[owner[a:b], column[a:b] - low] = 1
        total += matrix @ matrix.T
    return total


def _comparer(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("bucket")
        field = {name: table[name].to_numpy() for name in ("bucket", "path", "block", "node", "copies", "size")}
        members, paths = table["members"].to_pylist(), table["paths"].to_pylist()
        edges = np.flatnonzero(np.diff(field["bucket"])) + 1
        nodes, roots, links = [], [], []
        for first, last in zip([0, *edges], [*edges, len(table)]):
            count, size = last - first, field["size"][first:last].astype(np.float32)
            if count < 2:
                continue
            items = np.frombuffer(b"".join(members[first:last]), np.uint32)
            common = _shared(np.repeat(np.arange(count), field["size"][first:last]), items, count)
            linked = common * (1 + threshold) >= threshold * (size[:, None] + size[None, :]) - 1e-6
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            block = field["block"][first:last]
            if block.min() != block.max():
                linked &= block[:, None] != block[None, :]
            a, b = np.nonzero(linked)
            root = local_roots(count, a, b)
            path = field["path"][first]
            earlier = [(i, p) for i, own in enumerate(paths[first:last]) for p in own if p < path]
            if earlier:
                owner, items = map(np.array, zip(*earlier))
                linked &= _shared(owner, items, count) == 0
            own = field["node"][first:last]
            nodes.append(own), roots.append(own[root]), links.append(linked @ field["copies"][first:last])
        columns = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (nodes, roots, links)]
        return pa.table({name: x.astype(np.int64) for name, x in zip(("node", "root", "links"), columns)})
    return compare


def similar_documents(documents: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.9999) -> DataFrame:
    """Each document's links and class among documents of similar ``words``-word shingles.

    Two documents are linked if the Jaccard similarity of their sets of shingles is
    ``threshold`` or more; sets are compared by 32 bits of each shingle's hash.  Returns ``doc_id, n_links`` (linked documents, copies
    included), ``class_id`` (the smallest ``doc_id`` reachable over links) and ``kept``
    (whether it is the document's own).  Every link reported is exact; a pair at the
    threshold is found with a chance of about ``recall``, more similar ones with more.

    Words are runs of characters other than white space, compared unchanged; a shorter
    text is one shingle.  Texts that are null or without a word link with nothing.
    Rows without ``doc_id`` take no part and are kept; rows that share an id share a
    class.  An empty table gives no rows.
    """
    per_run = 1 / threshold
    runs = max(1, math.ceil(-math.log(1 - recall)))
    kind = documents.schema["doc_id"].dataType.simpleString()
    sets = keep(documents.select("doc_id", "text")
                .mapInArrow(_path_finder(words, runs, per_run, 3 * per_run), f"doc_id {kind}, {SETS}"), "join-sets")
    texts = sets.where("doc_id IS NOT NULL AND size > 0")
    distinct = texts.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"),
                                            F.first("paths").alias("paths"))
    distinct = keep(distinct, "join-distinct")

    def buckets(entries: DataFrame) -> DataFrame:
        return entries.groupBy("path").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(20,0)"))
                                           .alias("who")).where("n > 1")

    first = distinct.select("node", "copies", F.explode("paths").alias("at")).select("node", "copies", "at.*")
    sizes = keep(buckets(first), "join-buckets")
    deeper = (first.join(sizes.where(F.col("n") > SPLIT_ABOVE).select("path", "n"), "path")
              .select("node", "copies", F.col("path").alias("parent"), "n", F.explode("next").alias("step"))
              .withColumn("path", F.xxhash64("parent", "step")).drop("step"))
    # Near copies sample the same shingles again and again: their bucket stays as it is.
    dense = (deeper.groupBy("parent", "n", "path").count().groupBy("parent", "n")
             .agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("typical"))
             .where("2 * typical >= n").select("parent"))
    dense = keep(dense, "join-dense")
    split = keep(deeper.join(dense, "parent", "left_anti").select("node", "copies", "path").distinct(), "join-split")
    whole = sizes.join(dense.withColumnRenamed("parent", "path"), "path", "left_semi")
    final = sizes.where(F.col("n") <= SPLIT_ABOVE).unionByName(whole).unionByName(buckets(split))
    # Buckets with the same documents are compared once.
    final = keep(final.groupBy("n", "who").agg(F.min("path").alias("path")).select("path", "n"), "join-final-buckets", (sizes, dense))
    entries = first.drop("next").unionByName(split.select("node", "copies", "path")).distinct()
    places = (entries.join(final, "path").groupBy("node")
              .agg(F.first("copies").alias("copies"), F.collect_list(F.struct("path", "n")).alias("places")))
    members = keep(documents.select(F.col("doc_id").alias("node"), "text").join(places, "node")
                   .mapInArrow(_member_rows(words), MEMBERS), "join-members", (final, split))
    tasks = 1 + (members.agg(F.sum("size")).first()[0] or 0) * 4 // TASK_BYTES
    found = keep(members.groupBy(F.pmod(F.xxhash64("bucket"), F.lit(tasks)).alias("task"))
                 .applyInArrow(_comparer(threshold), LINKS), "join-links", (members,))

    classes = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (distinct.select("set_key", "node", "copies")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(classes, "node", "left")
             .select("set_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("class_id")))
    known = keep(known.where("n_links > 0"), "join-known", (distinct, found))
    joined = sets.select("doc_id", F.when(F.col("doc_id").isNotNull() & (F.col("size") > 0), F.col("set_key")).alias("set_key"))
    class_id = F.coalesce("class_id", "doc_id")
    result = joined.join(known, "set_key", "left").select(
        "doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), class_id.alias("class_id"),
        class_id.eqNullSafe(F.col("doc_id")).alias("kept"))
    return keep(result, "join-result", (sets, known))
