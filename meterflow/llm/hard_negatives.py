"""Mining hard negatives for training embedding models.

An anchor's positives are the nearest vectors of its own label.  Negatives that
score almost as high as a positive are often wrongly labelled, and far lower
ones teach nothing, so each positive opens a window of scores for vectors of
other labels.

Each shard of vectors is a multiway tree: every vector belongs to the nearest
of a node's split points, and each split point stores the range of its
distances to every subtree.  A window of scores is a ring of distances around
the anchor.  A subtree goes if any split point's range for it misses the
distances that the ring allows; what stays is compared in full in the leaves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import stored
from meterflow.llm.shards import NOTHING, SHARD_ROWS, Best, Index, Queries, Vectors, is_finite

SPLIT_POINTS = 12
LEAF_ROWS = 256
# Scores that a leaf computes at once.
LEAF_SCORES = 1 << 20
# Below every score.
UNFIT = -(1 << 45)


class Node:
    """Split points with their distance ranges to each subtree."""

    def __init__(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, children: list[Node | np.ndarray]):
        self.points, self.low, self.high, self.children = points, low, high, children


class RingTree:
    """A tree for windows of scores, among vectors of a query's label or of other labels.

    One more component gives all vectors the same length, so that a higher
    score always means a smaller distance.
    """

    def __init__(self, vectors: Vectors, split_points: int = SPLIT_POINTS, leaf_rows: int = LEAF_ROWS):
        self.vectors, self.split_points, self.leaf_rows = vectors, split_points, leaf_rows
        square = (vectors.x**2).sum(1)
        self.square = square.max(initial=0)
        lifted = np.column_stack([vectors.x, np.sqrt(self.square - square)])
        self.random = np.random.default_rng(1)
        self.top = self._grow(lifted, np.arange(len(lifted)))

    def _grow(self, x: np.ndarray, rows: np.ndarray) -> Node | np.ndarray:
        """A node, or the rows of a leaf in order: few ones, or equal vectors, which nothing splits."""
        if len(rows) <= self.leaf_rows:
            return rows
        # Of a few random vectors, those that lie far from one another.
        drawn = x[self.random.choice(rows, min(len(rows), 3 * self.split_points), replace=False)]
        apart = self._distances(drawn, drawn)
        chosen = [0]
        while len(chosen) < min(self.split_points, len(drawn)):
            chosen.append(int(apart[chosen].min(0).argmax()))
        points = drawn[chosen]
        away = self._distances(x[rows], points)
        nearest = away.argmin(1)
        parts = [np.flatnonzero(nearest == i) for i in np.unique(nearest)]
        if len(parts) == 1:
            return rows
        low, high = (np.column_stack([f(away[part], 0) for part in parts]) for f in (np.min, np.max))
        return Node(points[:, :-1], low, high, [self._grow(x, rows[part]) for part in parts])

    def _distances(self, x: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * self.square - 2 * x @ points.T, 0))

    def search(self, queries: Queries, best: Best, same: bool) -> None:
        """Offer each query the rows in its window: those of its own label (``same``) or of others."""
        square = (queries.x**2).sum(1) + self.square
        # Distances are rounded; so much more is let through.
        slack = 1e-6 * np.sqrt(square) + 1e-6

        def radius(scores: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(square[at] - 2 * scores, 0))

        def visit(node: Node | np.ndarray, at: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                step = max(1, LEAF_SCORES // max(1, len(node)))
                for i in range(0, len(at), step):
                    self._compare(node, at[i:i + step], queries, best, same)
                return
            # What the tree lifts in the split points, a query doesn't have.
            away = np.sqrt(np.maximum(square[at, None] - 2 * queries.x[at] @ node.points.T, 0))
            outer, inner = (radius(s[at], at)[:, None] for s in (best.least, queries.most))
            least = np.maximum(away - outer, inner - away) - slack[at, None]
            most = away + outer + slack[at, None]
            for child in np.argsort((away.mean(0)[:, None] + node.low).min(0)):
                open_ = ((least <= node.high[:, child]) & (most >= node.low[:, child])).all(1)
                if open_.any():
                    visit(node.children[child], at[open_])

        at = np.flatnonzero(best.least <= queries.most)
        if len(at):
            visit(self.top, at)

    def _compare(self, rows: np.ndarray, at: np.ndarray, queries: Queries, best: Best, same: bool) -> None:
        """Scores of a leaf's rows; each query gets its best ones."""
        v, k = self.vectors, best.score.shape[1]
        score = queries.x[at] @ v.x[rows].T
        fits = (score >= best.least[at, None]) & (score <= queries.most[at, None]) & (v.row[rows] != queries.row[at, None])
        fits &= (v.label[rows] == queries.label[at, None]) == same
        some = fits.any(1)
        at, fits = at[some], fits[some]
        score = np.where(fits, score[some].astype(np.int64), UNFIT)
        # Rows are in the order of their ids, so the place settles ties.
        place = np.arange(len(rows))
        key = score * len(rows) - place
        if len(rows) > k:
            place = np.argpartition(-key, k - 1, 1)[:, :k]
        else:
            place = np.broadcast_to(place, key.shape)
        score = np.where(np.take_along_axis(fits, place, 1), np.take_along_axis(score, place, 1), NOTHING)
        best.offer(at, score, v.id[rows][place], v.row[rows][place])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                        most_percent: int = 90, scale: float = 256.0, vec_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Hard negatives for each row that ``is_anchor`` picks.

    Components x become ``floor(scale * x)``, and a score is the inner product
    with the anchor, an exact integer.  Positives are the ``positives`` best
    other rows of the anchor's label; for each, the ``negatives`` best rows of
    other labels count that score from ``least_percent`` to ``most_percent``
    of it.  Ties go to the smaller id, a null id last.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without a label, or whose
    vector is null or holds null or non-finite components, take no part;
    shorter vectors count as if they ended in zeros; rows that repeat an id
    are rows of their own.  Ids and labels are integers.
    """
    rows = stored(vectors.filter(F.col(label).isNotNull() & is_finite(vector)).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col(vector).alias("vector")), "labelled-vectors")
    index = Index(rows, RingTree, scale, shard_rows)
    anchors = rows.filter("asks").select("row", "id", "label", "vector")
    no_limit = [F.lit(float(x)).alias(name) for x, name in (("-inf", "least"), ("inf", "most"))]
    nearest = index.search(anchors.select(F.col("row").alias("query"), "row", "label", "vector", *no_limit), positives, (True,))

    nearest = nearest.select(F.col("query").alias("row"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    hundredths = F.col("positive_score").cast("double")
    windows = stored(anchors.withColumnRenamed("id", "anchor_id").join(nearest, "row").select(
        F.monotonically_increasing_id().alias("query"), "*", F.ceil(hundredths * least_percent / 100).cast("double").alias("least"),
        F.floor(hundredths * most_percent / 100).cast("double").alias("most")), "score-windows")
    found = index.search(windows.select("query", "row", "label", "vector", "least", "most"), negatives, (False,))
    found = found.select("query", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return windows.select("query", "anchor_id", "positive_id", "positive_score").join(found, "query").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
