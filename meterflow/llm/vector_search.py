"""Exact top-k search by inner product with ball trees.

Every shard of vectors is a tree of nested balls, built once (``shards``).  It
is searched best node first: a ball's centre and radius bound the inner product
of all vectors in it, and a node whose bound is below the k-th best score so
far is skipped with all that it holds.  A query takes its k-th score from shard
to shard, and from a first round over a few shards to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import stored
from meterflow.llm.shards import BLOCK_ROWS, NOTHING, SHARD_ROWS, Best, Index, Queries, Vectors, is_finite

LEAF_ROWS = 256


class BallTree:
    """Nested balls around a shard's vectors; leaves hold up to ``LEAF_ROWS`` rows."""

    def __init__(self, vectors: Vectors):
        x = vectors.x
        self.id, self.row = vectors.id, vectors.row
        self.order = np.arange(len(x))
        self.nodes: list[tuple[int, int, int]] = []  # first row, end, number of the left child or -1
        centres, radii = [], []

        def ball(a: int, b: int) -> None:
            rows = x[self.order[a:b]]
            centre = rows.mean(0)
            centres.append(centre)
            radii.append(np.sqrt(((rows - centre)**2).sum(1).max()))
            self.nodes.append((a, b, -1))

        ball(0, len(x))
        for at in self._growing():
            a, b, _ = self.nodes[at]
            if b - a <= LEAF_ROWS:
                continue
            rows = x[self.order[a:b]]
            far = rows[((rows - centres[at])**2).sum(1).argmax()]
            other = rows[((rows - far)**2).sum(1).argmax()]
            half = (b - a) // 2
            self.order[a:b] = self.order[a:b][np.argpartition(rows @ (other - far), half)]
            self.nodes[at] = (a, b, len(self.nodes))
            ball(a, a + half)
            ball(a + half, b)
        self.x = x[self.order]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def _growing(self):
        at = 0
        while at < len(self.nodes):
            yield at
            at += 1

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each query can have in each ball, with room for rounding."""
        length = np.sqrt((queries**2).sum(1))[:, None]
        reach = np.sqrt((self.centres**2).sum(1)) + self.radii
        return queries @ self.centres.T + length * self.radii + 1e-9 * (1 + length * reach)

    def search(self, queries: Queries, best: Best) -> None:
        """Offer each query its best rows."""
        place = {r: i for i, r in enumerate(self.row.tolist())}
        k = best.score.shape[1]
        for start in range(0, len(queries.x), 1024):
            at = np.arange(start, min(start + 1024, len(queries.x)))
            near, scores = np.zeros((len(at), k), np.int64), np.full((len(at), k), NOTHING)
            for i, bounds in zip(at.tolist(), self.bounds(queries.x[at]).tolist()):
                rows, found = self.nearest(queries.x[i], bounds, k, best.least[i], place.get(queries.row[i], -1))
                near[i - start, :len(rows)], scores[i - start, :len(rows)] = rows, found
            best.offer(at, scores, self.id[near], self.row[near])

    def nearest(self, query: np.ndarray, bounds: list[float], k: int, least: float, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` best but row ``skip``, ties to the first rows."""
        heap = [(-bounds[0], 0)]
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        while heap and -heap[0][0] >= least:
            _, at = heapq.heappop(heap)
            a, b, child = self.nodes[at]
            if child >= 0:
                for c in (child, child + 1):
                    if bounds[c] >= least:
                        heapq.heappush(heap, (-bounds[c], c))
                continue
            found = self.x[a:b] @ query
            near = np.flatnonzero(found >= least)
            near = near[self.order[a + near] != skip]
            rows, scores = np.r_[rows, self.order[a + near]], np.r_[scores, found[near]]
            if len(scores) >= k:
                least = max(least, np.partition(scores, -k)[-k])
                rows, scores = rows[scores >= least], scores[scores >= least]
        best = np.lexsort((rows, -scores))[:k]
        return rows[best], scores[best]


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
                         vec_id: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS,
                         block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` picks.

    Components x become ``floor(scale * x)``, so scores are exact integers (as
    long as they stay below 2**53).  A query's own row is no candidate; ties
    go to the smaller id, a null id last.  Vectors that are null or hold null
    or non-finite components take no part; shorter vectors count as if they
    ended in zeros.  Rows that repeat an id are searched and found as rows of
    their own.  Ids are integers.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    rows = stored(vectors.filter(is_finite(vector)).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("long").alias("id"), F.lit(0).cast("long").alias("label"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(vector).alias("vector")), "vectors")
    no_limit = [F.lit(float(x)).alias(name) for x, name in (("-inf", "least"), ("inf", "most"))]
    queries = rows.filter("asks").select(F.col("row").alias("query"), "row", "label", "vector", *no_limit)
    found = Index(rows, BallTree, scale, shard_rows).search(queries, k, block_rows=block_rows)
    ids = rows.filter("asks").select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return found.join(ids, "query").select("query_id", "rank", F.col("id").alias("vec_id"), "score")
