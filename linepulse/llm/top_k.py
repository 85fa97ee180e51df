"""Exact top-k search by inner product, with branch and bound over columns.

Queries and candidates meet in blocks.  In a block the candidates lie column by
column, and a query's scores grow one group of dimensions at a time.  What the
remaining dimensions can still add or take away is at most the product of the
two vectors' remaining lengths.  Candidates whose upper bound is below the k-th
best lower bound cannot be among the results and are compacted away before the
next group of dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as columns, shorter ones padded with zeros."""
    lengths = np.asarray(pa.compute.list_value_length(vectors))
    values = np.asarray(pa.compute.list_flatten(vectors))
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((width, len(lengths)), np.int64)
    matrix[column, row] = values
    return matrix


def _tails(matrix: np.ndarray, cuts: list[int]) -> np.ndarray:
    """Length of each vector from each cut on, rounded up a little."""
    squares = matrix.astype(np.float64) ** 2
    return np.stack([np.sqrt(squares[cut:].sum(0)) * (1 + 1e-9) for cut in cuts])


def _searcher(k: int, dimensions: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        parts = []
        if len(queries) and len(candidates):
            width = max(int(np.asarray(pa.compute.list_value_length(t["vector"])).max()) for t in (queries, candidates))
            cuts = [*range(0, width, dimensions), width]
            asked, held = _matrix(queries["vector"], width), _matrix(candidates["vector"], width)
            asked_tails, held_tails = _tails(asked, cuts), _tails(held, cuts)
            ids = candidates["vec_id"].to_numpy()
            for i, query in enumerate(queries["query_id"].to_numpy()):
                alive = np.flatnonzero(ids != query)
                score = np.zeros(len(alive), np.int64)
                for level, (start, stop) in enumerate(zip(cuts, cuts[1:]), 1):
                    for d in range(start, stop):
                        score = score + asked[d, i] * held[d, alive]
                    if len(alive) > k:
                        slack = asked_tails[level, i] * held_tails[level, alive]
                        floor = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                        stay = np.flatnonzero(score + slack >= floor - 1e-6 * (1 + abs(floor)))
                        alive, score = alive[stay], score[stay]
                best = np.lexsort((ids[alive], -score))[:k]
                parts.append((np.full(len(best), query), ids[alive][best], score[best]))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return search


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, dimensions: int = 8,
                query_block: int = 1024, candidate_block: int = 8192) -> DataFrame:
    """Each query's ``k`` candidates with the highest integer inner product.

    ``queries`` has ``query_id`` and ``vector`` (array of long), ``candidates``
    ``vec_id`` and ``vector``.  Returns ``query_id, rank, vec_id, score``; equal
    scores rank by smaller ``vec_id``.  A candidate with the query's own id is left out.

    Rows with a null id or vector, or a null in the vector, take no part.  Shorter
    vectors count as padded with zeros.  Repeated queries are asked once; repeated
    candidates are each listed.  Fewer than ``k`` candidates give fewer rows, empty
    tables none.  Scores must fit in a long.
    """
    def usable(frame: DataFrame, key: str) -> DataFrame:
        return frame.select(F.col(key).cast("long"), F.col("vector").cast("array<long>")).where(
            F.col(key).isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))

    asked, held = usable(queries, "query_id").distinct(), usable(candidates, "vec_id")
    across, down = 1 + asked.count() // query_block, 1 + held.count() // candidate_block

    def placed(frame: DataFrame, key: str, own: int, other: int) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        return frame.select("*", F.pmod(F.xxhash64(key), F.lit(own)).alias(f"{key}_block"),
                            F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("other"))

    left = placed(asked, "query_id", across, down).select(
        F.col("query_id_block").alias("a"), F.col("other").cast("long").alias("b"), "query_id", "vector")
    right = placed(held, "vec_id", down, across).select(
        F.col("other").cast("long").alias("a"), F.col("vec_id_block").alias("b"), "vec_id", "vector")
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(_searcher(k, dimensions), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
