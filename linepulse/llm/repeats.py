"""Find every window of a text that also stands anywhere else in the corpus.

Two windows are equal only if they share their winnowed anchor, so the work is
split by anchor: no text is compared with texts that share none.

1. Each text gives its anchors, with a hash of the surroundings that the
   anchor's windows cover.  Anchors seen once are done with.
2. Equal surroundings are counted and kept once, however many copies there are.
3. The surroundings of each remaining anchor are handed, grouped into buckets
   of bounded size, to a ``resolve`` function, which marks the repeated windows.
4. The marks return to all places with these surroundings, and merge per text.

Positions count items: bytes or words, as the ``items`` function cuts them.
Texts are told apart by a 64-bit hash of id and text, so null or repeated ids
do no harm: rows equal in both count as copies and share their result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.rolling import anchors, byte_items, mix, running_sum, stretch_hash, text_groups
from linepulse.llm.tables import keep

SEEDS = "text_key long, seed long, context long, at int, before int, after int"
CONTEXTS = "seed long, context long, copies long, before int, after int, content binary"
MARKS = "seed long, context long, first int, last int"
#: Surroundings of one bucket, in bytes: what one task resolves at a time.
BUCKET_BYTES = 900_000


@dataclass(frozen=True)
class Repeats:
    """How windows are cut and compared.

    ``items(data, bounds)`` gives a number per item and the texts' bounds in
    items; ``content(data, bounds)`` the array whose slices describe
    surroundings; ``resolve`` marks repeated windows in a bucket of them.
    """

    window: int
    gram: int
    items: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    content: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    resolve: Callable[[pa.Table], pa.Table]
    most_contexts: int = 4000


def with_key(texts: DataFrame) -> DataFrame:
    """Add ``text_key``, a hash of ``doc_id`` and ``text``."""
    return texts.withColumn("text_key", F.xxhash64("doc_id", "text"))


def _seeds(how: Repeats):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            for rows, data, bounds in text_groups(batch["text"]):
                items, bounds = how.items(data, bounds)
                at, seed, first, last = anchors(items, bounds, how.gram, how.window)
                text = np.searchsorted(bounds, at, "right") - 1
                context = stretch_hash(running_sum(items), first, last + how.window) if len(at) else seed
                context = mix(context + mix((at - first) * 2**20 + last - first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[rows][text]), pa.array(seed.view(np.int64)), pa.array(context.view(np.int64)),
                     *(pa.array(x.astype(np.int32)) for x in (at - bounds[text], at - first, last - at))],
                    ["text_key", "seed", "context", "at", "before", "after"])
    return run


def _contexts(how: Repeats):
    """Cut the wanted surroundings out of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["wanted"]
            for rows, data, bounds in text_groups(batch["text"]):
                content, bounds = how.content(data, bounds)
                own = wanted[rows]
                entries = own.flatten()
                text = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                field = {name: entries.field(name) for name in ("seed", "context", "copies", "at", "before", "after")}
                at = field["at"].to_numpy() + bounds[text]
                starts = at - field["before"].to_numpy()
                ends = at + field["after"].to_numpy() + how.window
                cut = pa.array([content[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(field[name] for name in ("seed", "context", "copies", "before", "after")), cut],
                    ["seed", "context", "copies", "before", "after", "content"])
    return run


def window_hashes(contexts: pa.Table | pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the given surroundings.

    Returns each window's row, its start relative to the anchor, and a hash of
    its content, which is what lies before the anchor and what follows from it.
    """
    pieces = contexts["content"].to_pylist()
    size = np.array([len(x) for x in pieces], np.int64)
    before, after = contexts["before"].to_numpy().astype(np.int64), contexts["after"].to_numpy()
    width = size // (before + after + window)
    total = running_sum(byte_items(np.frombuffer(b"".join(pieces), np.uint8)))
    count = before + after + 1
    row = np.repeat(np.arange(len(pieces)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = (np.cumsum(size) - size)[row] + step * width[row]
    anchor = start + (before[row] - step) * width[row]
    left, right = stretch_hash(total, start, anchor), stretch_hash(total, anchor, start + window * width[row])
    return row, step - before[row], mix(left) + right


def _windows(how: Repeats):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                row, first, window = window_hashes(some, how.window)
                taken = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [*(some[name].take(taken) for name in ("seed", "context", "copies")),
                     pa.array(first.astype(np.int32)), pa.array(window.view(np.int64))],
                    ["seed", "context", "copies", "first", "window"])
    return run


def repeated_ranges(texts: DataFrame, how: Repeats) -> DataFrame:
    """``text_key`` and ``ranges``: the item ranges covered by repeated windows.

    ``texts`` has ``text_key`` and ``text``.  Texts without a repeat have no row.
    Ranges of one text may touch or overlap.
    """
    seeds = texts.select("text_key", "text").mapInArrow(_seeds(how), SEEDS)
    # Stored first, so that the join below sees two plain inputs and can split a common anchor.
    repeated = keep(seeds.groupBy("seed").count().where("count > 1").select("seed"), "repeat-seeds")
    places = keep(seeds.join(repeated, "seed", "left_semi"), "repeat-places", (repeated,))

    classes = places.groupBy("seed", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("text_key", "at", "before", "after")).alias("where"))
    chosen = classes.groupBy("where.text_key").agg(F.collect_list(F.struct(
        "seed", "context", "copies", "where.at", "where.before", "where.after")).alias("wanted"))
    # Of equal rows one is enough; the join has brought them together.
    holders = texts.select("text_key", "text").join(chosen, "text_key").groupBy("text_key").agg(
        F.first("text").alias("text"), F.first("wanted").alias("wanted"))
    contexts = keep(holders.select("text", "wanted").mapInArrow(_contexts(how), CONTEXTS), "repeat-contexts")

    crowded = keep(contexts.groupBy("seed").count().where(F.col("count") > how.most_contexts).select("seed"), "repeat-crowded")
    size = contexts.agg(F.sum(F.length("content"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    marks = (contexts.join(crowded, "seed", "left_anti")
             .groupBy(F.pmod("seed", F.lit(buckets)).alias("bucket"))
             .applyInArrow(how.resolve, MARKS))
    marks = keep(marks.unionByName(_crowded_marks(contexts.join(crowded, "seed", "left_semi"), how)), "repeat-marks", (contexts, crowded))
    ranges = (places.join(marks, ["seed", "context"])
            .groupBy("text_key").agg(F.collect_set(F.struct(
                (F.col("at") + F.col("first")).alias("start"),
                (F.col("at") + F.col("last") + how.window).alias("end"))).alias("ranges")))
    return keep(ranges, "repeat-ranges", (places, marks))


def _crowded_marks(contexts: DataFrame, how: Repeats) -> DataFrame:
    """Marks for anchors with too many surroundings for one bucket.

    Their windows are spread by their whole content and counted, which keeps
    no group together.
    """
    windows = contexts.mapInArrow(
        _windows(how), "seed long, context long, copies long, first int, window long")
    counted = windows.groupBy("seed", "first", "window").agg(F.sum("copies").alias("copies")).where("copies > 1")
    return (windows.drop("copies").join(counted, ["seed", "first", "window"], "left_semi")
            .select("seed", "context", "first", F.col("first").alias("last")))


def covered(ranges: pa.ListArray, rows: int, bounds: np.ndarray) -> np.ndarray:
    """Which items of a group of texts lie in their row's ranges."""
    change = np.zeros(int(bounds[-1]) + 1, np.int64)
    entries = ranges.flatten()
    if len(entries):
        lengths = ranges.value_lengths().fill_null(0).to_numpy()
        offset = np.repeat(bounds[:rows], lengths)
        np.add.at(change, entries.field("start").to_numpy() + offset, 1)
        np.add.at(change, entries.field("end").to_numpy() + offset, -1)
    return np.cumsum(change[:-1]) > 0


def runs_of(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of set flags that stays within one owner."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (owner[at[1:]] != owner[at[:-1]])
    first = np.flatnonzero(new)
    return at[first], at[np.append(first[1:], len(at)) - 1]
